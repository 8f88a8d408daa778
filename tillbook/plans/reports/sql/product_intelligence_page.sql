WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           nullif(trim(buying_group, ' '), '') AS BuyingGroup
    FROM prod_sale LEFT JOIN dim_customer USING (customer_key)
)
SELECT BuyingGroup,
       CASE grouping(stock_item_key, MonthStart) WHEN 1 THEN 'product' WHEN 2 THEN 'month'
            ELSE 'card' END AS Visual,
       stock_item_key AS StockItemKey, MonthStart, coalesce(sum(quantity), 0)::BIGINT AS Quantity,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       (sign(coalesce(sum(profit), 0)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(coalesce(sum(profit), 0)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(18,2) AS MarginPct
FROM sales GROUP BY BuyingGroup, GROUPING SETS ((), (stock_item_key), (MonthStart))
