SELECT CASE WHEN grouping(invoice_date_key) = 0 THEN 'invoice_date'
            WHEN grouping(customer_key) = 0 THEN 'customer' ELSE 'salesperson' END AS Lookup,
       invoice_date_key AS InvoiceDateKey, customer_key AS CustomerKey,
       salesperson_key AS SalespersonKey, count(*) AS RowCount,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM prod_sale
GROUP BY GROUPING SETS ((invoice_date_key), (customer_key), (salesperson_key))
