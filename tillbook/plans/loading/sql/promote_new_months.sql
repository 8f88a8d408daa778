WITH new_rows AS (
    FROM staging_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), refusal AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM staging_sale)
          OR EXISTS (FROM staging_sale
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM staging_sale) THEN 'GATE_FAILED'
        WHEN NOT EXISTS (FROM new_rows) THEN 'NO_OP'
        WHEN EXISTS (FROM new_rows WHERE sale_key IS NULL
                     OR sale_key IN (SELECT sale_key FROM prod_sale)) THEN 'KEY_VIOLATION'
    END AS status
), inserted AS (
    FROM new_rows WHERE (FROM refusal) IS NULL
), loaded AS (
    FROM prod_sale UNION ALL FROM inserted
), outcome AS (
    SELECT CASE
        WHEN status IS NOT NULL THEN status
        WHEN EXISTS (FROM loaded
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM loaded) THEN 'AUDIT_FAILED'
        ELSE 'SUCCESS' END AS Status
    FROM refusal
)
SELECT Status, (SELECT count(*) FROM prod_sale) AS PROD_Rows_Before,
       (SELECT count(*) FROM inserted) AS New_Rows_Inserted,
       (SELECT count(*) FROM loaded) AS PROD_Rows_After,
       (SELECT count(*) FROM staging_sale WHERE invoice_date_key IS NULL) AS Undated_Rows,
       (SELECT coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) FROM loaded)
           AS PROD_Revenue_After,
       if(Status = 'SUCCESS', 'Incremental promotion complete.', NULL) AS Message
FROM outcome
