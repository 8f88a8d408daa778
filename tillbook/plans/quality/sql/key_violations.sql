WITH batch AS (
    SELECT sale_key AS SaleKey, count(*) AS BatchRows,
           min(invoice_date_key) AS FirstInvoiceDate, max(invoice_date_key) AS LastInvoiceDate
    FROM source_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
    GROUP BY 1
)
SELECT SaleKey, 'NULL_KEY' AS Violation, * EXCLUDE SaleKey FROM batch WHERE SaleKey IS NULL
UNION ALL
SELECT SaleKey, 'REPEATED', * EXCLUDE SaleKey FROM batch WHERE SaleKey IS NOT NULL AND BatchRows > 1
UNION ALL
SELECT SaleKey, 'IN_PRODUCTION', * EXCLUDE SaleKey
FROM batch WHERE SaleKey IN (SELECT sale_key FROM prod_sale)
