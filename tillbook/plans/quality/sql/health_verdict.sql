WITH sales AS (
    SELECT 'source' AS tier, * FROM source_sale
    UNION ALL SELECT 'staging', * FROM staging_sale
    UNION ALL SELECT 'prod', * FROM prod_sale
)
SELECT name AS Database_Name,
       if(count(customer_key) = count(*), 'PASS', 'FAIL') AS CustomerKey_Nulls,
       if(count(stock_item_key) = count(*), 'PASS', 'FAIL') AS StockItemKey_Nulls,
       if(count(salesperson_key) = count(*), 'PASS', 'FAIL') AS SalespersonKey_Nulls,
       if(count(city_key) = count(*), 'PASS', 'FAIL') AS CityKey_Nulls,
       if(count(DISTINCT [sale_key]) = count(*), 'PASS', 'FAIL') AS Duplicate_SaleKeys,
       if(count(tier) > 0, 'PASS', 'FAIL') AS Has_Rows
FROM (VALUES ('source'), ('staging'), ('prod')) names(name) LEFT JOIN sales ON tier = name
GROUP BY name
