WITH versions AS (
    SELECT *, count(*) AS copies FROM source_sale GROUP BY ALL
), outcomes AS (
    SELECT invoice_date_key, total_excluding_tax, 1 AS n, CASE
        WHEN sale_key IS NULL THEN 'NULL_SALE_KEY'
        WHEN invoice_date_key IS NULL THEN 'UNDATED'
        WHEN list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4
            THEN 'NULL_DIMENSION_KEY'
        WHEN count(*) OVER (PARTITION BY sale_key) > 1 THEN 'KEY_CONFLICT'
        ELSE 'LOADED' END AS Outcome
    FROM versions
    UNION ALL
    SELECT invoice_date_key, total_excluding_tax, copies - 1, 'REPEAT'
    FROM versions WHERE copies > 1
)
SELECT date_trunc('month', invoice_date_key)::DATE AS MonthStart, Outcome,
       sum(n)::BIGINT AS RowCount,
       coalesce(sum(n * total_excluding_tax::DECIMAL(38,2)), 0)::DECIMAL(18,2) AS Revenue
FROM outcomes GROUP BY 1, 2
