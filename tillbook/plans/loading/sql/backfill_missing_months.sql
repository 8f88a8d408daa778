WITH RECURSIVE backlog AS (
    SELECT *, dense_rank() OVER (ORDER BY month DESC) AS turn
    FROM (SELECT *, date_trunc('month', invoice_date_key)::DATE AS month FROM source_sale) s
    WHERE month IS NOT NULL
      AND NOT EXISTS (FROM prod_sale p WHERE date_trunc('month', p.invoice_date_key) = s.month)
), flagged AS (
    SELECT *, sale_key IS NULL OR sale_key IN (SELECT sale_key FROM prod_sale) AS taken,
           list(DISTINCT turn) OVER (PARTITION BY sale_key) AS sharers,
           count(*) OVER (PARTITION BY month, sale_key) > 1
              OR list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4
              AS unsound
    FROM backlog
), months AS (
    SELECT turn, month, count(*) AS n, bool_or(taken) AS taken, bool_or(unsound) AS unsound,
           list_distinct(flatten(list(sharers))) AS sharers,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS revenue
    FROM flagged GROUP BY turn, month
), run(turn, loaded) AS (
    SELECT 0::BIGINT, []::BIGINT[]
    UNION ALL
    SELECT m.turn, if(unsound OR taken OR list_has_any(loaded, sharers), loaded, loaded || [m.turn])
    FROM run JOIN months m ON m.turn = run.turn + 1
)
SELECT month AS MonthStart,
       CASE WHEN list_contains(loaded, turn) THEN 'LOADED'
            WHEN unsound THEN 'GATE_FAILED' ELSE 'KEY_VIOLATION' END AS Status,
       n AS SourceRows, if(Status = 'LOADED', n, 0) AS RowsInserted,
       if(Status = 'LOADED', revenue, 0)::DECIMAL(18,2) AS RevenueInserted
FROM months JOIN run USING (turn)
