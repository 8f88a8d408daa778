WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           nullif(trim(sales_territory, ' '), '') AS Territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key) WHERE invoice_date_key IS NOT NULL
), days AS (
    SELECT generate_series(min(invoice_date_key), max(invoice_date_key), INTERVAL 1 DAY) FROM sales
), grid AS (
    SELECT Territory, unnest((FROM days))::DATE AS Date FROM (SELECT DISTINCT Territory FROM sales)
), running AS (
    SELECT g.Territory, Date,
           coalesce(sum(sum(total_excluding_tax)) OVER so_far, 0)::DECIMAL(18,2) AS RevenueYTD,
           coalesce(sum(sum(profit)) OVER so_far, 0)::DECIMAL(18,2) AS ProfitYTD
    FROM grid g
    LEFT JOIN sales s ON s.Territory IS NOT DISTINCT FROM g.Territory AND invoice_date_key = Date
    GROUP BY 1, 2
    WINDOW so_far AS (PARTITION BY g.Territory, year(Date) ORDER BY Date)
)
SELECT now.*, ago.RevenueYTD AS PriorRevenueYTD, ago.ProfitYTD AS PriorProfitYTD
FROM running now
LEFT JOIN running ago
       ON ago.Territory IS NOT DISTINCT FROM now.Territory AND ago.Date = now.Date - INTERVAL 1 YEAR
