WITH grants AS (
    SELECT lower(trim(user_name, ' ')) AS name, nullif(trim(sales_territory, ' '), '') AS Territory
    FROM territory_access WHERE name NOT IN ('', 'bi_admin', 'dbo')
    QUALIFY bool_or(lower(trim(role_name, ' ')) = 'db_owner') OVER (PARTITION BY name) IS NOT TRUE
), parts AS (
    FROM grants WHERE Territory IS NOT NULL
    UNION ALL BY NAME
    SELECT nullif(trim(sales_territory, ' '), '') AS Territory, city_key FROM dim_city
    UNION ALL BY NAME
    SELECT nullif(trim(sales_territory, ' '), '') AS Territory, sale_key, total_excluding_tax
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
)
SELECT Territory, count(city_key) AS Cities, count(DISTINCT name) AS Users,
       count(sale_key) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       CASE WHEN Users = 0 THEN 'ADMIN_ONLY' WHEN Cities = 0 THEN 'UNKNOWN_TERRITORY'
            ELSE 'COVERED' END AS Status
FROM parts GROUP BY 1
