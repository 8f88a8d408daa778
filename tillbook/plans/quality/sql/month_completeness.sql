WITH sales AS (
    SELECT 'source' AS Tier, invoice_date_key AS invoiced FROM source_sale
    UNION ALL SELECT 'staging', invoice_date_key FROM staging_sale
    UNION ALL SELECT 'prod', invoice_date_key FROM prod_sale
), calendar AS (
    SELECT *, unnest(generate_series(MonthStart, last_day(MonthStart), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT Tier, date_trunc('month', invoiced)::DATE AS MonthStart FROM sales)
), days AS (
    SELECT *, if(isodow(day) <= 6, day, NULL) AS trading_day FROM calendar
)
SELECT d.Tier, MonthStart, count(invoiced) AS RowCount,
       min(invoiced) AS FirstInvoiceDate, max(invoiced) AS LastInvoiceDate,
       count(trading_day) FILTER (invoiced IS NULL) AS TradingDaysMissing,
       CASE WHEN TradingDaysMissing = 0 THEN 'COMPLETE'
            WHEN FirstInvoiceDate <= min(trading_day) AND LastInvoiceDate >= max(trading_day)
            THEN 'GAPS' ELSE 'PARTIAL' END AS Status
FROM days d LEFT JOIN sales s ON s.Tier = d.Tier AND invoiced = day
GROUP BY 1, 2
