WITH ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, total_excluding_tax AS sold,
           NULL::DECIMAL(18,2) AS planned
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
    UNION ALL
    SELECT salesperson_key, target_date, NULL, target_revenue
    FROM revenue_target WHERE target_date IS NOT NULL
)
SELECT year(day)::INT AS Year,
       coalesce(sum(sold), 0)::DECIMAL(18,2) AS Revenue, sum(planned)::DECIMAL(18,2) AS Target,
       (Revenue - Target)::DECIMAL(18,2) AS Variance,
       100 * Variance::DOUBLE / nullif(Target, 0) AS VariancePct,
       100 * Revenue::DOUBLE / nullif(Target, 0) AS AttainmentPct,
       CASE WHEN Revenue >= Target THEN 'green' WHEN Revenue < Target THEN 'red' END AS Status
FROM ledger GROUP BY 1
