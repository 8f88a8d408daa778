WITH new_rows AS (
    FROM staging_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
)
SELECT salesperson_key AS SalespersonKey, year(invoice_date_key)::INT AS InvoiceYear,
       count(DISTINCT sale_key) AS TransactionCount,
       sum(total_excluding_tax)::DECIMAL(18,2) AS TotalRevenue,
       sum(profit)::DECIMAL(18,2) AS TotalProfit,
       rank() OVER (PARTITION BY InvoiceYear ORDER BY TotalRevenue DESC NULLS LAST)
           AS RevenueRankByYear,
       bool_or(bool_or(added)) OVER (PARTITION BY InvoiceYear) AS Refreshed
FROM (SELECT *, false AS added FROM prod_sale UNION ALL SELECT *, true FROM new_rows)
GROUP BY 1, 2
