WITH events AS (
    SELECT city_key, total_excluding_tax, invoice_date_key AS day, true AS invoiced FROM prod_sale
    UNION ALL SELECT city_key, total_excluding_tax, delivery_date_key, false FROM prod_sale
)
SELECT nullif(trim(sales_territory, ' '), '') AS Territory,
       date_trunc('month', day)::DATE AS MonthStart,
       count(*) FILTER (invoiced) AS InvoicedRows,
       coalesce(sum(total_excluding_tax) FILTER (invoiced), 0)::DECIMAL(18,2) AS InvoicedRevenue,
       count(*) FILTER (NOT invoiced) AS DeliveredRows,
       coalesce(sum(total_excluding_tax) FILTER (NOT invoiced), 0)::DECIMAL(18,2)
           AS DeliveredRevenue
FROM events LEFT JOIN dim_city USING (city_key)
WHERE day IS NOT NULL GROUP BY 1, 2
