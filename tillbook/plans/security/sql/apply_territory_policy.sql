WITH users AS (
    SELECT lower(trim(user_name, ' ')) AS UserName, list(trim(sales_territory, ' ')) AS granted,
           bool_or(lower(trim(user_name, ' ')) IN ('bi_admin', 'dbo')
                   OR lower(trim(role_name, ' ')) = 'db_owner') AS admin
    FROM territory_access WHERE trim(user_name, ' ') != '' GROUP BY 1
), sales AS (
    SELECT *, nullif(trim(sales_territory, ' '), '') AS territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
)
SELECT UserName, PolicyState, count(sale_key) AS VisibleRows,
       count(DISTINCT city_key) AS VisibleCities,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM (SELECT *, unnest(['OFF', 'ON']) AS PolicyState FROM users)
LEFT JOIN sales ON PolicyState = 'OFF' OR admin OR list_contains(granted, territory)
GROUP BY 1, 2
