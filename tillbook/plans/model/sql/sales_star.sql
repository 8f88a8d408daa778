SELECT sale_key AS SaleKey, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
       (delivery_date_key - invoice_date_key)::INT AS ShippingDays,
       nullif(trim(customer_name, ' '), '') AS Customer,
       nullif(trim(buying_group, ' '), '') AS BuyingGroup,
       nullif(trim(stock_item_name, ' '), '') AS Product,
       nullif(trim(city_name, ' '), '') AS City,
       nullif(trim(state_province, ' '), '') AS State,
       nullif(trim(sales_territory, ' '), '') AS Territory,
       nullif(trim(employee_name, ' '), '') AS Salesperson,
       quantity AS Quantity, total_excluding_tax AS Revenue, profit AS Profit
FROM prod_sale
LEFT JOIN dim_customer USING (customer_key)
LEFT JOIN dim_stock_item USING (stock_item_key)
LEFT JOIN dim_city USING (city_key)
LEFT JOIN dim_employee ON employee_key = salesperson_key
