WITH sales AS (
    SELECT *, nullif(trim(sales_territory, ' '), '') AS Territory,
           nullif(trim(state_province, ' '), '') AS State,
           nullif(trim(city_name, ' '), '') AS City
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
)
SELECT CASE grouping(State, city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'territory' END
           AS Level,
       Territory, State, city_key AS CityKey, City, count(*) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       (sign(coalesce(sum(profit), 0)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(coalesce(sum(profit), 0)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(18,2) AS MarginPct
FROM sales
GROUP BY GROUPING SETS ((Territory, State, city_key, City), (Territory, State), (Territory))
