WITH unmatched AS (
    SELECT 'customer' AS Dimension, customer_key AS MissingKey, total_excluding_tax
    FROM prod_sale ANTI JOIN dim_customer USING (customer_key)
    UNION ALL SELECT 'product', stock_item_key, total_excluding_tax
    FROM prod_sale ANTI JOIN dim_stock_item USING (stock_item_key)
    UNION ALL SELECT 'city', city_key, total_excluding_tax
    FROM prod_sale ANTI JOIN dim_city USING (city_key)
    UNION ALL SELECT 'employee', salesperson_key, total_excluding_tax
    FROM prod_sale ANTI JOIN dim_employee ON salesperson_key = employee_key
)
SELECT Dimension, MissingKey, count(*) AS SaleRows,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM unmatched WHERE MissingKey IS NOT NULL GROUP BY 1, 2
