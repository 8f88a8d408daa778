SELECT city_key AS CityKey, nullif(trim(city_name, ' '), '') AS City,
       nullif(trim(state_province, ' '), '') AS State,
       nullif(trim(sales_territory, ' '), '') AS Territory,
       latitude AS Latitude, longitude AS Longitude, count(DISTINCT sale_key) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
FROM prod_sale LEFT JOIN dim_city USING (city_key)
GROUP BY ALL
