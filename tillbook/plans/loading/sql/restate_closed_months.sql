WITH sent AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart FROM source_sale
), held AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart FROM prod_sale
), drifted AS (
    (FROM sent EXCEPT ALL FROM held) UNION ALL (FROM held EXCEPT ALL FROM sent)
), flagged AS (
    SELECT *, sale_key IS NULL OR count(*) OVER (PARTITION BY sale_key) > 1
           OR list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4
           OR EXISTS (FROM held h WHERE h.sale_key = s.sale_key
                      AND h.MonthStart IS DISTINCT FROM s.MonthStart) AS unsound
    FROM sent s
), offered AS (
    SELECT MonthStart, bool_or(unsound) AS unsound, count(*) AS n,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS revenue
    FROM flagged GROUP BY 1
), closed AS (
    SELECT MonthStart, count(*) AS RowsBefore,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS RevenueBefore
    FROM held WHERE MonthStart IS NOT NULL GROUP BY 1
), judged AS (
    SELECT *, CASE WHEN NOT EXISTS (FROM drifted d WHERE d.MonthStart = closed.MonthStart)
                   THEN 'UNCHANGED' WHEN NOT unsound THEN 'RESTATED' ELSE 'REFUSED' END AS Status
    FROM closed LEFT JOIN offered USING (MonthStart)
)
SELECT MonthStart, Status, RowsBefore, if(Status = 'RESTATED', n, RowsBefore) AS RowsAfter,
       RevenueBefore, if(Status = 'RESTATED', revenue, RevenueBefore) AS RevenueAfter
FROM judged
