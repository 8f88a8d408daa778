WITH newest AS (
    SELECT max(date_trunc('month', invoice_date_key)::DATE) AS month
    FROM source_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), staged AS (
    FROM source_sale WHERE date_trunc('month', invoice_date_key)::DATE = (FROM newest)
), accepted AS (
    SELECT min(list_count([city_key, customer_key, stock_item_key, salesperson_key, sale_key])) = 5
           AND count(*) = count(DISTINCT sale_key)
           AND NOT bool_or(sale_key IN (SELECT sale_key FROM prod_sale))
    FROM staged
), sales AS (
    SELECT 'DEPLOYED' AS Phase, 'staging' AS Tier, * FROM staging_sale
    UNION ALL SELECT 'DEPLOYED', 'prod', * FROM prod_sale
    UNION ALL SELECT 'AFTER_LOAD', 'staging', * FROM staged
    UNION ALL SELECT 'AFTER_LOAD', 'staging', * FROM staging_sale WHERE (FROM newest) IS NULL
    UNION ALL SELECT 'AFTER_LOAD', 'prod', * FROM prod_sale
    UNION ALL SELECT 'AFTER_LOAD', 'prod', * FROM staged WHERE (FROM accepted)
), shown(Phase, Tier) AS (
    VALUES ('DEPLOYED', 'staging'), ('DEPLOYED', 'prod'),
           ('AFTER_LOAD', 'staging'), ('AFTER_LOAD', 'prod')
)
SELECT Phase, Tier, count(s.Tier) AS BaseRows,
       count(DISTINCT [salesperson_key, year(invoice_date_key)]) FILTER (s.Tier NOTNULL) AS KpiRows,
       count(DISTINCT [city_key, salesperson_key, customer_key]) FILTER (s.Tier NOTNULL)
       AS BridgeRows,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       if(min(list_count([city_key, customer_key, stock_item_key, salesperson_key])) = 4
          AND count(*) = count(DISTINCT [sale_key]), 'PASS', 'FAIL') AS Verdict
FROM shown LEFT JOIN sales s USING (Phase, Tier)
GROUP BY 1, 2
