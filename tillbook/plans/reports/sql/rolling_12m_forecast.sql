WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart,
           nullif(trim(sales_territory, ' '), '') AS Territory
    FROM prod_sale LEFT JOIN dim_city USING (city_key) WHERE invoice_date_key IS NOT NULL
), training AS (
    SELECT DISTINCT MonthStart, year(MonthStart) * 12 + month(MonthStart) AS x
    FROM sales
    WHERE MonthStart > (SELECT min(MonthStart) FROM sales)
      AND MonthStart < (SELECT max(MonthStart) FROM sales)
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart) + INTERVAL 12 MONTH,
                                  INTERVAL 1 MONTH))::DATE AS MonthStart
    FROM sales
), monthly AS (
    SELECT g.Territory, g.MonthStart, coalesce(sum(total_excluding_tax), 0)::DOUBLE AS revenue,
           g.MonthStart > (SELECT max(MonthStart) FROM sales) AS ahead
    FROM (SELECT Territory, unnest((SELECT list(MonthStart) FROM months)) AS MonthStart
          FROM (SELECT DISTINCT Territory FROM sales)) g
    LEFT JOIN sales s
           ON s.Territory IS NOT DISTINCT FROM g.Territory AND s.MonthStart = g.MonthStart
    GROUP BY 1, 2
), lines AS (
    SELECT Territory AS fitted, regr_slope(revenue, x) AS slope,
           regr_intercept(revenue, x) AS intercept
    FROM monthly JOIN training USING (MonthStart) GROUP BY 1 HAVING count(*) > 1
)
SELECT Territory, MonthStart, if(ahead, 'forecast', 'actual') AS Kind,
       if(ahead, intercept + slope * (year(MonthStart) * 12 + month(MonthStart)), revenue) AS Value,
       if(Value IS NULL, NULL,
          sum(Value) OVER (PARTITION BY Territory ORDER BY MonthStart ROWS 11 PRECEDING))
           AS Rolling12M
FROM monthly LEFT JOIN lines ON fitted IS NOT DISTINCT FROM Territory
