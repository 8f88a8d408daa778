SELECT stock_item_key AS StockItemKey, nullif(trim(stock_item_name, ' '), '') AS Product,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       (sign(coalesce(sum(profit), 0)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(coalesce(sum(profit), 0)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(18,2) AS MarginPct
FROM prod_sale LEFT JOIN dim_stock_item USING (stock_item_key)
GROUP BY 1, 2
