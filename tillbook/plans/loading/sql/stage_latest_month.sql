WITH newest AS (
    SELECT max(date_trunc('month', invoice_date_key)::DATE) AS month
    FROM source_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), staged AS (
    FROM source_sale WHERE date_trunc('month', invoice_date_key)::DATE = (FROM newest)
), staging AS (
    FROM staged UNION ALL FROM staging_sale WHERE (FROM newest) IS NULL
)
SELECT if(month IS NULL, 'NO_OP', 'SUCCESS') AS Status,
       year(month)::INT AS Staged_Year, month(month)::INT AS Staged_Month,
       (SELECT count(*) FROM staged) AS Rows_Loaded_To_DEV,
       if(month IS NULL, NULL, 'Run sp_PromoteDEVtoPROD to promote to PROD.') AS Next_Step,
       (SELECT count(*) FROM staging) AS Staging_Rows,
       (SELECT coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) FROM staging) AS Staging_Revenue
FROM newest
