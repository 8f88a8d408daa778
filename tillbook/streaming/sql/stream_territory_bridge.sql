SELECT city_key AS CityKey, salesperson_key AS SalespersonKey, customer_key AS CustomerKey,
       bool_and(streamed) AS Added
FROM (SELECT *, false AS streamed FROM prod_sale UNION ALL SELECT *, true FROM source_sale)
GROUP BY 1, 2, 3
