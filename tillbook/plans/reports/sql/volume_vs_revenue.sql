SELECT stock_item_key AS StockItemKey, nullif(trim(stock_item_name, ' '), '') AS Product,
       coalesce(sum(quantity), 0)::BIGINT AS Quantity,
       coalesce(sum(total_chiller_items), 0)::BIGINT AS ChillerItems,
       coalesce(sum(total_dry_items), 0)::BIGINT AS DryItems,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM prod_sale LEFT JOIN dim_stock_item USING (stock_item_key)
GROUP BY 1, 2
