WITH ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, invoice_date_key, total_excluding_tax AS sold,
           NULL AS planned
    FROM prod_sale
    UNION ALL SELECT salesperson_key, target_date, NULL, NULL, target_revenue FROM revenue_target
)
SELECT salesperson_key AS SalespersonKey, year(day)::INT AS Year,
       coalesce(sum(sold), 0)::DECIMAL(18,2) AS Revenue, max(invoice_date_key) AS LastInvoiceDate,
       sum(planned)::DECIMAL(18,2) AS Target,
       CASE WHEN Revenue >= Target THEN 'green' WHEN Revenue < Target THEN 'red' END AS Status
FROM ledger WHERE salesperson_key IS NOT NULL AND day IS NOT NULL
GROUP BY 1, 2
