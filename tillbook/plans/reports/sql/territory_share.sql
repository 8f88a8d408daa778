WITH territories AS (
    SELECT nullif(trim(sales_territory, ' '), '') AS Territory,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
    FROM prod_sale LEFT JOIN dim_city USING (city_key) GROUP BY 1
)
SELECT Metric, Territory, Value,
       100 * Value::DOUBLE / nullif(sum(Value) OVER (PARTITION BY Metric), 0) AS SharePct
FROM (UNPIVOT territories ON Revenue, Profit INTO NAME Metric VALUE Value)
