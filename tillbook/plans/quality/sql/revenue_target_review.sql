WITH planned AS (
    SELECT salesperson_key AS SalespersonKey, date_trunc('month', target_date)::DATE AS MonthStart,
           count(*) AS TargetRows, sum(target_revenue)::DECIMAL(18,2) AS Target,
           count(*) > count(target_revenue) AS has_null,
           count(*) > count(DISTINCT (target_date, target_revenue)) AS has_repeat
    FROM revenue_target GROUP BY 1, 2
), sold AS (
    SELECT salesperson_key AS SalespersonKey, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           sum(total_excluding_tax) AS Revenue
    FROM prod_sale GROUP BY 1, 2
), findings AS (
    SELECT *, 'UNDATED' AS Finding FROM planned WHERE MonthStart IS NULL
    UNION ALL SELECT *, 'UNKNOWN_SALESPERSON' FROM planned
              ANTI JOIN dim_employee ON employee_key = SalespersonKey
    UNION ALL SELECT *, 'NULL_AMOUNT' FROM planned WHERE has_null
    UNION ALL SELECT *, 'REPEATED' FROM planned WHERE has_repeat
    UNION ALL SELECT *, 'NOT_POSITIVE' FROM planned WHERE Target <= 0
    UNION ALL SELECT SalespersonKey, MonthStart, 0, NULL, NULL, NULL, 'NO_TARGET'
              FROM sold ANTI JOIN planned USING (SalespersonKey, MonthStart)
              WHERE SalespersonKey IS NOT NULL AND MonthStart IN (SELECT MonthStart FROM planned)
)
SELECT SalespersonKey, MonthStart, Finding, TargetRows, Target,
       coalesce(Revenue, 0)::DECIMAL(18,2) AS Revenue
FROM findings LEFT JOIN sold USING (SalespersonKey, MonthStart)
