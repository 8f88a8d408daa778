WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart), INTERVAL 1 MONTH))::DATE
        AS MonthStart
    FROM sales
), grid AS (
    FROM (SELECT customer_key, min(MonthStart) AS since FROM sales GROUP BY 1)
    JOIN months ON MonthStart >= since
)
SELECT g.customer_key AS CustomerKey, g.MonthStart,
       coalesce(sum(if(s.MonthStart = g.MonthStart, total_excluding_tax, 0)), 0)::DECIMAL(18,2)
           AS Revenue,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue12M,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit12M
FROM grid g
LEFT JOIN sales s ON s.customer_key IS NOT DISTINCT FROM g.customer_key
      AND s.MonthStart BETWEEN g.MonthStart - INTERVAL 11 MONTH AND g.MonthStart
GROUP BY 1, 2
