WITH users AS (
    SELECT lower(trim(user_name, ' ')) AS UserName, list(trim(sales_territory, ' ')) AS granted,
           bool_or(lower(trim(user_name, ' ')) = 'dbo'
                   OR lower(trim(role_name, ' ')) = 'db_owner') IS TRUE AS is_owner
    FROM territory_access WHERE trim(user_name, ' ') != '' GROUP BY 1
), sales AS (
    SELECT *, nullif(trim(sales_territory, ' '), '') AS territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
), counted AS (
    SELECT UserName, is_owner, PolicyState,
           count(sale_key) AS Sale, count(sale_key) AS vw_Sales_Base,
           count(DISTINCT [salesperson_key, year(invoice_date_key)]) FILTER (sale_key NOTNULL)
           AS vw_Salesperson_KPI,
           count(DISTINCT [city_key, salesperson_key, customer_key]) FILTER (sale_key NOTNULL)
           AS vw_Territory_Sales
    FROM (SELECT *, unnest(['OFF', 'ON']) AS PolicyState FROM users)
    LEFT JOIN sales ON PolicyState = 'OFF' OR is_owner OR UserName = 'bi_admin'
                    OR list_contains(granted, territory)
    GROUP BY ALL
)
SELECT UserName, ObjectName, PolicyState,
       if(is_owner OR ObjectName = 'vw_Sales_Base', 'GRANTED', 'DENIED') AS Access,
       if(Access = 'GRANTED', size, NULL) AS VisibleRows
FROM counted
UNPIVOT (size FOR ObjectName IN (Sale, vw_Sales_Base, vw_Salesperson_KPI, vw_Territory_Sales))
