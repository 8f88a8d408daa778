WITH new_rows AS (
    FROM staging_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), refused AS (
    SELECT EXISTS (FROM staging_sale
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM staging_sale)
          OR EXISTS (FROM new_rows WHERE sale_key IS NULL
                     OR sale_key IN (SELECT sale_key FROM prod_sale))
), seen AS (
    SELECT *, false AS added FROM prod_sale
    UNION ALL SELECT *, true FROM new_rows WHERE NOT (FROM refused)
)
SELECT Phase, count(added) AS RowCount, count(DISTINCT sale_key) AS SaleKeys,
       count(DISTINCT date_trunc('month', invoice_date_key)::DATE) AS Months,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM (VALUES ('BEFORE', false), ('STOPPED', false), ('RESUMED', true), ('REPEATED', true))
     phases(Phase, done)
LEFT JOIN seen ON done OR NOT added
GROUP BY Phase
