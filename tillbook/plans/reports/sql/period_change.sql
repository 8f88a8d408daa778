WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart), INTERVAL 1 MONTH))::DATE
        AS MonthStart
    FROM sales
), monthly AS (
    SELECT g.stock_item_key AS StockItemKey, g.MonthStart,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
    FROM (SELECT stock_item_key, unnest((SELECT list(MonthStart) FROM months)) AS MonthStart
          FROM (SELECT DISTINCT stock_item_key FROM sales)) g
    LEFT JOIN sales s
           ON s.stock_item_key IS NOT DISTINCT FROM g.stock_item_key AND s.MonthStart = g.MonthStart
    GROUP BY 1, 2
)
SELECT StockItemKey, Metric, MonthStart, Value,
       lag(Value, 1) OVER series AS PriorMonth, lag(Value, 12) OVER series AS PriorYear,
       100 * (Value - PriorMonth)::DOUBLE / nullif(PriorMonth, 0) AS MoMPct,
       100 * (Value - PriorYear)::DOUBLE / nullif(PriorYear, 0) AS YoYPct
FROM (UNPIVOT monthly ON Revenue, Profit INTO NAME Metric VALUE Value)
WINDOW series AS (PARTITION BY StockItemKey, Metric ORDER BY MonthStart)
