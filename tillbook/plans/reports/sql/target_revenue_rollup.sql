WITH periods AS (
    SELECT *, date_trunc(Grain, target_date)::DATE AS PeriodStart
    FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS Grain FROM revenue_target)
    WHERE target_date IS NOT NULL
)
SELECT if(grouping(salesperson_key) = 0, 'salesperson', 'all') AS Scope,
       salesperson_key AS SalespersonKey, Grain, PeriodStart, count(*) AS TargetRows,
       sum(target_revenue)::DECIMAL(18,2) AS Target
FROM periods GROUP BY Grain, PeriodStart, ROLLUP (salesperson_key)
