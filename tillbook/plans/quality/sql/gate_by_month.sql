WITH numbered AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           row_number() OVER (PARTITION BY MonthStart, sale_key) AS occurrence
    FROM source_sale WHERE invoice_date_key IS NOT NULL
)
SELECT MonthStart, count(*) AS Row_Count,
       count(*) - count(customer_key) AS Null_CustomerKeys,
       count(*) - count(stock_item_key) AS Null_StockItemKeys,
       count(*) - count(salesperson_key) AS Null_SalespersonKeys,
       count(*) - count(city_key) AS Null_CityKeys,
       count(*) FILTER (occurrence = 2) AS Duplicate_SaleKeys,
       if(greatest(Null_CustomerKeys, Null_StockItemKeys, Null_SalespersonKeys, Null_CityKeys,
                   Duplicate_SaleKeys) = 0, 'PASS', 'FAIL') AS Verdict
FROM numbered GROUP BY MonthStart
