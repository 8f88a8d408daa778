WITH RECURSIVE seen(Login, SalespersonKey) AS (
    SELECT lower(trim(login_name, ' ')), employee_key
    FROM dim_employee WHERE trim(login_name, ' ') != ''
    UNION SELECT Login, employee_key FROM seen JOIN dim_employee ON manager_key = SalespersonKey
), revenue AS (
    SELECT salesperson_key AS SalespersonKey,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
    FROM prod_sale GROUP BY 1
)
SELECT Login, SalespersonKey, Revenue,
       rank() OVER (PARTITION BY Login ORDER BY Revenue DESC) AS RevenueRank
FROM seen JOIN revenue USING (SalespersonKey)
