WITH sent AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM source_sale s
    WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
), months AS (
    SELECT MonthStart, count(*) AS SourceRows,
           min(invoice_date_key) AS Earliest_Date, max(invoice_date_key) AS Latest_Date,
           Earliest_Date > MonthStart + (isodow(MonthStart) = 7)::INT
           OR Latest_Date < last_day(MonthStart) - (isodow(last_day(MonthStart)) = 7)::INT AS held,
           min(list_count([city_key, customer_key, stock_item_key, salesperson_key])) < 4
           OR count(*) > count(DISTINCT [sale_key]) AS unhealthy,
           bool_or(sale_key IS NULL OR sale_key IN (SELECT sale_key FROM prod_sale)) AS taken
    FROM sent GROUP BY 1
)
SELECT MonthStart, SourceRows, Earliest_Date, Latest_Date,
       CASE WHEN held THEN 'HELD'
            WHEN MonthStart < (SELECT max(MonthStart) FROM months WHERE NOT held) THEN 'WAITING'
            WHEN unhealthy THEN 'GATE_FAILED'
            WHEN taken THEN 'KEY_VIOLATION'
            WHEN EXISTS (FROM prod_sale
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
            THEN 'AUDIT_FAILED' ELSE 'SUCCESS' END AS Status,
       if(NOT (held OR unhealthy OR taken)
          AND MonthStart = (SELECT max(MonthStart) FROM months WHERE NOT held), SourceRows, 0)
       AS RowsInserted
FROM months
