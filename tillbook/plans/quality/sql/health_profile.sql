WITH sales AS (
    SELECT 'source' AS tier, * FROM source_sale
    UNION ALL SELECT 'staging', * FROM staging_sale
    UNION ALL SELECT 'prod', * FROM prod_sale
)
SELECT name AS Database_Name, count(tier) AS Row_Count,
       min(invoice_date_key) AS Earliest_Date, max(invoice_date_key) AS Latest_Date,
       nullif(count(tier), 0) - count(customer_key) AS Null_CustomerKeys,
       nullif(count(tier), 0) - count(stock_item_key) AS Null_StockItemKeys,
       nullif(count(tier), 0) - count(salesperson_key) AS Null_SalespersonKeys,
       nullif(count(tier), 0) - count(city_key) AS Null_CityKeys,
       sum(total_excluding_tax)::DECIMAL(18,2) AS Total_Revenue,
       sum(profit)::DECIMAL(18,2) AS Total_Profit,
       count(*) FILTER (occurrence = 2) AS Duplicate_SaleKeys
FROM (VALUES ('source'), ('staging'), ('prod')) names(name)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY tier, sale_key) AS occurrence FROM sales)
       ON tier = name
GROUP BY name
