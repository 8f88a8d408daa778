WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), grid AS (
    SELECT salesperson_key, make_date(year, unnest(range(1, 13)), 1) AS MonthStart
    FROM (SELECT DISTINCT salesperson_key, year(MonthStart) AS year FROM sales)
)
SELECT g.salesperson_key AS SalespersonKey, g.MonthStart,
       coalesce(sum(if(s.MonthStart = g.MonthStart, total_excluding_tax, 0)), 0)::DECIMAL(18,2)
           AS Revenue,
       coalesce(sum(if(s.MonthStart = g.MonthStart, profit, 0)), 0)::DECIMAL(18,2) AS Profit,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS RevenueYTD,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS ProfitYTD
FROM grid g
LEFT JOIN sales s ON s.salesperson_key IS NOT DISTINCT FROM g.salesperson_key
      AND year(s.MonthStart) = year(g.MonthStart) AND s.MonthStart <= g.MonthStart
WHERE g.MonthStart <= (SELECT max(MonthStart) FROM sales)
GROUP BY 1, 2
