WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           nullif(trim(sales_territory, ' '), '') AS Territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key) WHERE invoice_date_key IS NOT NULL
), labelled AS (
    SELECT year(MonthStart)::INT AS Year, unnest(['card', 'trend', 'territory']) AS Visual,
           unnest([NULL, strftime(MonthStart, '%Y-%m'), Territory]) AS Label,
           total_excluding_tax, profit
    FROM sales
    UNION ALL
    SELECT Year, 'trend', strftime(make_date(Year, unnest(range(1, 13)), 1), '%Y-%m'), 0, 0
    FROM (SELECT DISTINCT year(MonthStart)::INT AS Year FROM sales)
), page AS (
    SELECT Year, Visual, Label, coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
    FROM labelled GROUP BY 1, 2, 3
), targets AS (
    SELECT year(target_date) AS Year, 'Revenue' AS Metric, 'card' AS Visual,
           sum(target_revenue)::DECIMAL(18,2) AS Target
    FROM revenue_target GROUP BY 1
)
SELECT Year, Metric, Visual, Label, Value, Target,
       CASE WHEN Value >= Target THEN 'green' WHEN Value < Target THEN 'red' END AS Status
FROM (UNPIVOT page ON Revenue, Profit INTO NAME Metric VALUE Value)
LEFT JOIN targets USING (Year, Metric, Visual)
