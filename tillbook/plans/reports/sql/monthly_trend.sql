WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart), INTERVAL 1 MONTH))::DATE
        AS MonthStart
    FROM sales
), monthly AS (
    SELECT MonthStart, coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
    FROM months LEFT JOIN sales USING (MonthStart) GROUP BY 1
)
SELECT Metric, MonthStart, strftime(MonthStart, '%Y-%m') AS MonthLabel, Value
FROM (UNPIVOT monthly ON Revenue, Profit INTO NAME Metric VALUE Value)
