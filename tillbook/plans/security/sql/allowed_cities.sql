WITH users AS (
    SELECT lower(trim(user_name, ' ')) AS UserName, list(trim(sales_territory, ' ')) AS granted,
           bool_or(lower(trim(user_name, ' ')) IN ('bi_admin', 'dbo')
                   OR lower(trim(role_name, ' ')) = 'db_owner') AS admin
    FROM territory_access WHERE trim(user_name, ' ') != '' GROUP BY 1
)
SELECT UserName, city_key AS CityKey, if(admin, 'admin', 'territory') AS Reason
FROM users JOIN dim_city ON admin OR list_contains(granted, nullif(trim(sales_territory, ' '), ''))
