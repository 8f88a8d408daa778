SELECT nullif(trim(sales_territory, ' '), '') AS Territory, count(*) AS SaleRows,
       count(delivery_date_key - invoice_date_key) AS DeliveredRows,
       avg(delivery_date_key - invoice_date_key) AS AvgShippingDays
FROM prod_sale LEFT JOIN dim_city USING (city_key)
GROUP BY 1
