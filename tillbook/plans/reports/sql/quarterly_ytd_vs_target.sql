WITH ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, total_excluding_tax AS sold,
           NULL::DECIMAL(18,2) AS planned
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
    UNION ALL
    SELECT salesperson_key, target_date, NULL, target_revenue
    FROM revenue_target WHERE target_date IS NOT NULL
)
SELECT salesperson_key AS SalespersonKey, year(day)::INT AS Year, through::INT AS Quarter,
       coalesce(sum(sold) FILTER (quarter(day) <= through), 0)::DECIMAL(18,2) AS RevenueYTD,
       (sum(planned) FILTER (quarter(day) <= through))::DECIMAL(18,2) AS TargetYTD,
       (RevenueYTD - TargetYTD)::DECIMAL(18,2) AS VarianceYTD,
       CASE WHEN VarianceYTD >= 0 THEN 'green' WHEN VarianceYTD < 0 THEN 'red' END AS Status
FROM (SELECT *, unnest(range(1, 5)) AS through FROM ledger)
GROUP BY 1, 2, 3
