WITH sales AS (
    SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
), training AS (
    SELECT DISTINCT MonthStart, year(MonthStart) * 12 + month(MonthStart) AS x
    FROM sales
    WHERE MonthStart > (SELECT min(MonthStart) FROM sales)
      AND MonthStart < (SELECT max(MonthStart) FROM sales)
), months AS (
    SELECT unnest(generate_series(min(MonthStart), max(MonthStart), INTERVAL 1 MONTH))::DATE
        AS MonthStart
    FROM sales
), observed AS (
    SELECT g.stock_item_key, x, coalesce(sum(total_excluding_tax), 0)::DOUBLE AS revenue
    FROM (SELECT stock_item_key, unnest((SELECT list(MonthStart) FROM months)) AS MonthStart
          FROM (SELECT DISTINCT stock_item_key FROM sales)) g
    LEFT JOIN sales s
           ON s.stock_item_key IS NOT DISTINCT FROM g.stock_item_key AND s.MonthStart = g.MonthStart
    JOIN training t ON t.MonthStart = g.MonthStart
    GROUP BY 1, 2
), lines AS (
    SELECT stock_item_key, regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept
    FROM observed GROUP BY 1 HAVING count(*) > 1
), effects AS (
    SELECT stock_item_key, x % 12 AS season, avg(revenue - intercept - slope * x) AS effect
    FROM observed JOIN lines USING (stock_item_key) GROUP BY 1, 2
), ahead AS (
    SELECT *, year(MonthStart) * 12 + month(MonthStart) AS x, month(MonthStart) % 12 AS season
    FROM (SELECT stock_item_key,
                 ((SELECT max(MonthStart) FROM sales) + to_months(unnest(range(1, 13))))::DATE
                     AS MonthStart
          FROM (SELECT DISTINCT stock_item_key FROM sales WHERE stock_item_key IS NOT NULL))
)
SELECT stock_item_key AS StockItemKey, MonthStart, intercept + slope * x AS Trend,
       Trend + coalesce(effect, 0) AS Forecast
FROM ahead LEFT JOIN lines USING (stock_item_key) LEFT JOIN effects USING (stock_item_key, season)
