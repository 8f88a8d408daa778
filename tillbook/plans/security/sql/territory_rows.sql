WITH users AS (
    SELECT lower(trim(user_name, ' ')) AS UserName, list(trim(sales_territory, ' ')) AS granted,
           bool_or(lower(trim(user_name, ' ')) IN ('bi_admin', 'dbo')
                   OR lower(trim(role_name, ' ')) = 'db_owner') AS admin
    FROM territory_access WHERE trim(user_name, ' ') != '' GROUP BY 1
)
SELECT sale_key AS SaleKey, city_key AS CityKey, customer_key AS CustomerKey,
       stock_item_key AS StockItemKey, invoice_date_key AS InvoiceDateKey,
       delivery_date_key AS DeliveryDateKey, salesperson_key AS SalespersonKey,
       quantity AS Quantity, total_excluding_tax AS TotalExcludingTax, profit AS Profit,
       total_chiller_items AS TotalChillerItems, total_dry_items AS TotalDryItems
FROM prod_sale LEFT JOIN dim_city USING (city_key)
JOIN users ON admin OR list_contains(granted, nullif(trim(sales_territory, ' '), ''))
WHERE UserName = 'ambercoast_manager'
