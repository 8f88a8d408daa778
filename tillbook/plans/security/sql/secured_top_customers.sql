WITH users AS (
    SELECT lower(trim(user_name, ' ')) AS UserName, list(trim(sales_territory, ' ')) AS granted,
           bool_or(lower(trim(user_name, ' ')) IN ('bi_admin', 'dbo')
                   OR lower(trim(role_name, ' ')) = 'db_owner') AS admin
    FROM territory_access WHERE trim(user_name, ' ') != '' GROUP BY 1
), revenue AS (
    SELECT UserName, customer_key AS CustomerKey,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
    JOIN users ON admin OR list_contains(granted, nullif(trim(sales_territory, ' '), ''))
    WHERE customer_key IS NOT NULL GROUP BY 1, 2
)
SELECT UserName,
       (row_number() OVER (PARTITION BY UserName ORDER BY Revenue DESC, CustomerKey))::INT
           AS Position,
       CustomerKey, Revenue
FROM revenue QUALIFY "Position" <= 20
