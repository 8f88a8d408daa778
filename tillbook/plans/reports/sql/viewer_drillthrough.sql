WITH RECURSIVE team(member) AS (
    SELECT employee_key FROM dim_employee
    WHERE lower(trim(login_name, ' ')) = 'director.north@retail.example'
    UNION SELECT employee_key FROM team JOIN dim_employee ON manager_key = member
), seen AS (
    SELECT *, nullif(trim(state_province, ' '), '') AS State, nullif(trim(city_name, ' '), '') AS City
    FROM prod_sale JOIN dim_city USING (city_key)
    WHERE salesperson_key IN (FROM team) AND trim(sales_territory, ' ') = 'Birch Uplands'
)
SELECT CASE grouping(State, city_key) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS Level,
       State, city_key AS CityKey, City, count(*) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
FROM seen GROUP BY GROUPING SETS ((State, city_key, City), (State), ()) HAVING count(*) > 0
