SELECT DISTINCT year(invoice_date_key)::INT AS InvoiceYear,
       month(invoice_date_key)::INT AS InvoiceMonth, 'Pending promotion' AS Status
FROM staging_sale s
WHERE NOT EXISTS (
    FROM prod_sale p
    WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST
