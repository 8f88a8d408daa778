WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), training AS (
    SELECT DISTINCT MonthStart, year(MonthStart) * 12 + month(MonthStart) AS x
    FROM sales
    WHERE MonthStart > (SELECT min(MonthStart) FROM sales)
      AND MonthStart < (SELECT max(MonthStart) FROM sales)
), ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, total_excluding_tax AS sold,
           NULL::DECIMAL(18,2) AS planned
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
    UNION ALL
    SELECT salesperson_key, target_date, NULL, target_revenue
    FROM revenue_target WHERE target_date IS NOT NULL
), latest AS (
    SELECT max(MonthStart) FROM sales
), people AS (
    SELECT salesperson_key AS SalespersonKey, year(day)::INT AS Year,
           coalesce(sum(sold), 0)::DECIMAL(18,2) AS RevenueToDate,
           sum(planned)::DECIMAL(18,2) AS Target
    FROM ledger WHERE salesperson_key IS NOT NULL AND year(day) = year((FROM latest))
    GROUP BY 1, 2
), observed AS (
    SELECT SalespersonKey, x, coalesce(sum(total_excluding_tax), 0)::DOUBLE AS revenue
    FROM (SELECT SalespersonKey, unnest((SELECT list(x) FROM training)) AS x FROM people)
    LEFT JOIN sales
           ON salesperson_key = SalespersonKey AND year(MonthStart) * 12 + month(MonthStart) = x
    GROUP BY 1, 2
), lines AS (
    SELECT SalespersonKey, regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept,
           range(month((FROM latest)) + 1, 13) AS months_left
    FROM observed GROUP BY 1 HAVING count(*) > 1
)
SELECT SalespersonKey, Year, RevenueToDate,
       RevenueToDate + len(months_left) * (intercept + slope * Year * 12)
           + slope * coalesce(list_sum(months_left), 0) AS Projected,
       Target, 100 * Projected / nullif(Target, 0) AS AttainmentPct
FROM people LEFT JOIN lines USING (SalespersonKey)
