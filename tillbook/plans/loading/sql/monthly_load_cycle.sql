WITH newest AS (
    SELECT max(date_trunc('month', invoice_date_key)::DATE) AS month
    FROM source_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), staged AS (
    FROM source_sale WHERE date_trunc('month', invoice_date_key)::DATE = (FROM newest)
), refusal AS (
    SELECT CASE
        WHEN NOT EXISTS (FROM staged) THEN 'NO_OP'
        WHEN EXISTS (FROM staged
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM staged) THEN 'GATE_FAILED'
        WHEN EXISTS (FROM staged WHERE sale_key IS NULL
                     OR sale_key IN (SELECT sale_key FROM prod_sale)) THEN 'KEY_VIOLATION'
    END AS status
), loaded AS (
    SELECT *, false AS added FROM prod_sale
    UNION ALL SELECT *, true FROM staged WHERE (FROM refusal) IS NULL
), outcome AS (
    SELECT CASE
        WHEN status IS NOT NULL THEN status
        WHEN EXISTS (FROM loaded
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM loaded) THEN 'AUDIT_FAILED'
        ELSE 'SUCCESS' END
    FROM refusal
)
SELECT date_trunc('month', invoice_date_key)::DATE AS MonthStart, count(*) AS RowCount,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       bool_or(added) AS LoadedNow, (FROM outcome) AS Status
FROM loaded GROUP BY 1
