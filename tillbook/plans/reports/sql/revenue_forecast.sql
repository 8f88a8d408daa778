WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), training AS (
    SELECT DISTINCT MonthStart, year(MonthStart) * 12 + month(MonthStart) AS x
    FROM sales
    WHERE MonthStart > (SELECT min(MonthStart) FROM sales)
      AND MonthStart < (SELECT max(MonthStart) FROM sales)
), monthly AS (
    SELECT MonthStart, coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS revenue
    FROM sales GROUP BY 1
), line AS (
    SELECT regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept
    FROM monthly JOIN training USING (MonthStart) HAVING count(*) > 1
), months AS (
    SELECT max(MonthStart) AS last_loaded,
           unnest(generate_series(min(MonthStart), max(MonthStart) + INTERVAL 12 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS MonthStart
    FROM sales
)
SELECT MonthStart, if(MonthStart > last_loaded, 'forecast', 'actual') AS Kind,
       if(Kind = 'actual', coalesce(monthly.revenue, 0), NULL)::DECIMAL(18,2) AS Revenue,
       if(Kind = 'forecast', intercept + slope * (year(MonthStart) * 12 + month(MonthStart)), NULL)
           AS Forecast
FROM months LEFT JOIN monthly USING (MonthStart) LEFT JOIN line ON true
