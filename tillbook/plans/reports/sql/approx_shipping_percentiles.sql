WITH deliveries AS (
    SELECT nullif(trim(sales_territory, ' '), '') AS Territory,
           (delivery_date_key - invoice_date_key)::INT AS days
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
)
SELECT Territory, count(*) AS DeliveredRows, quantile_disc(days, 0.5) AS P50,
       quantile_disc(days, 0.9) AS P90, quantile_disc(days, 0.99) AS P99
FROM deliveries WHERE days IS NOT NULL GROUP BY 1
