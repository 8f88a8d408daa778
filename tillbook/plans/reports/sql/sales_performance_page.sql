WITH ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, total_excluding_tax AS sold,
           NULL::DECIMAL(18,2) AS planned
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
    UNION ALL
    SELECT salesperson_key, target_date, NULL, target_revenue
    FROM revenue_target WHERE target_date IS NOT NULL
), padded AS (
    FROM ledger
    UNION ALL
    SELECT NULL, make_date(year, unnest(range(1, 13)), 1), NULL, NULL
    FROM (SELECT DISTINCT year(day) AS year FROM ledger)
), covered AS (
    SELECT 'salesperson' AS Visual, salesperson_key AS SalespersonKey, NULL AS Period, *
    FROM ledger
    UNION ALL SELECT 'month', NULL, month(day), * FROM padded
    UNION ALL SELECT 'quarter_ytd', NULL, unnest(range(quarter(day), 5)), * FROM padded
)
SELECT year(day)::INT AS Year, Visual, SalespersonKey, Period::INT AS Period,
       coalesce(sum(sold), 0)::DECIMAL(18,2) AS Revenue, sum(planned)::DECIMAL(18,2) AS Target,
       (Revenue - Target)::DECIMAL(18,2) AS Variance
FROM covered GROUP BY 1, 2, 3, 4
