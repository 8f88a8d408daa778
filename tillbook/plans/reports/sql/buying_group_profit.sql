WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           nullif(trim(buying_group, ' '), '') AS BuyingGroup
    FROM prod_sale LEFT JOIN dim_customer USING (customer_key) WHERE invoice_date_key IS NOT NULL
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart), INTERVAL 1 MONTH))::DATE
        AS MonthStart
    FROM sales
)
SELECT g.BuyingGroup, g.MonthStart, coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
FROM (SELECT BuyingGroup, unnest((SELECT list(MonthStart) FROM months)) AS MonthStart
          FROM (SELECT DISTINCT BuyingGroup FROM sales)) g
    LEFT JOIN sales s
           ON s.BuyingGroup IS NOT DISTINCT FROM g.BuyingGroup AND s.MonthStart = g.MonthStart
GROUP BY 1, 2
