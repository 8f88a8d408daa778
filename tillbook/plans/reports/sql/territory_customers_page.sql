WITH sales AS (
    SELECT *, nullif(trim(sales_territory, ' '), '') AS Territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
), covered AS (
    SELECT 'territory' AS Visual, NULL::BIGINT AS CityKey, NULL::BIGINT AS CustomerKey, * FROM sales
    UNION ALL SELECT 'city', city_key, NULL, * FROM sales
    UNION ALL SELECT 'top_customer', NULL, customer_key, * FROM sales WHERE customer_key IS NOT NULL
), page AS (
    SELECT Territory, Visual, CityKey, CustomerKey,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           avg(delivery_date_key - invoice_date_key) AS AvgShippingDays,
           row_number() OVER (PARTITION BY Territory, Visual ORDER BY Revenue DESC, CustomerKey)
               AS place
    FROM covered GROUP BY 1, 2, 3, 4
)
SELECT Territory, Visual, CityKey, CustomerKey,
       if(Visual = 'top_customer', place, NULL)::INT AS Position, Revenue, AvgShippingDays
FROM page WHERE Visual != 'top_customer' OR place <= 20
