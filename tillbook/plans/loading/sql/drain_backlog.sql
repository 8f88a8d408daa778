-- Each cycle is judged as if all before it had loaded; those after the first failure are cut.
WITH backlog AS (
    SELECT *, dense_rank() OVER (ORDER BY month DESC) AS cycle
    FROM (SELECT *, date_trunc('month', invoice_date_key)::DATE AS month FROM source_sale) s
    WHERE month IS NOT NULL
      AND NOT EXISTS (FROM prod_sale p WHERE date_trunc('month', p.invoice_date_key) = s.month)
), flagged AS (
    SELECT *, sale_key IS NULL OR sale_key IN (SELECT sale_key FROM prod_sale)
              OR cycle > min(cycle) OVER (PARTITION BY sale_key) AS taken,
           count(*) OVER (PARTITION BY month, sale_key) > 1
              OR list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4
              AS unsound
    FROM backlog
), cycles AS (
    SELECT cycle, month, count(*) AS staged, CASE
        WHEN bool_or(unsound) THEN 'GATE_FAILED'
        WHEN bool_or(taken) THEN 'KEY_VIOLATION'
        WHEN EXISTS (FROM prod_sale
                 WHERE list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
          OR (SELECT count(*) > count(DISTINCT [sale_key]) FROM prod_sale) THEN 'AUDIT_FAILED'
        ELSE 'SUCCESS' END AS status
    FROM flagged GROUP BY cycle, month
    UNION ALL SELECT coalesce(max(cycle), 0) + 1, NULL, 0, 'NO_OP' FROM backlog
), run AS (
    SELECT *, if(status IN ('SUCCESS', 'AUDIT_FAILED'), staged, 0) AS inserted
    FROM cycles WHERE cycle <= (SELECT min(cycle) FROM cycles WHERE status != 'SUCCESS')
)
SELECT cycle::INT AS Cycle, month AS MonthStart, status AS Status, staged AS RowsStaged,
       inserted AS RowsInserted,
       ((SELECT count(*) FROM prod_sale) + sum(inserted) OVER (ORDER BY cycle))::BIGINT
           AS ProdRowsAfter
FROM run
