SELECT DISTINCT city_key AS CityKey, salesperson_key AS SalespersonKey, customer_key AS CustomerKey
FROM prod_sale
