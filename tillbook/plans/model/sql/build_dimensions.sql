SELECT 'customer' AS Dimension, customer_key AS MemberKey,
       nullif(trim(customer_name, ' '), '') AS Name,
       nullif(trim(buying_group, ' '), '') AS BuyingGroup
FROM dim_customer
UNION ALL BY NAME
SELECT 'product' AS Dimension, stock_item_key AS MemberKey,
       nullif(trim(stock_item_name, ' '), '') AS Name
FROM dim_stock_item
UNION ALL BY NAME
SELECT 'city' AS Dimension, city_key AS MemberKey, nullif(trim(city_name, ' '), '') AS Name,
       nullif(trim(state_province, ' '), '') AS State,
       nullif(trim(sales_territory, ' '), '') AS Territory
FROM dim_city
UNION ALL BY NAME
SELECT 'employee' AS Dimension, employee_key AS MemberKey,
       nullif(trim(employee_name, ' '), '') AS Name, manager_key AS ManagerKey,
       lower(nullif(trim(login_name, ' '), '')) AS Login
FROM dim_employee
