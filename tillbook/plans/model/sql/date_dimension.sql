WITH dates AS (
    SELECT unnest([invoice_date_key, delivery_date_key]) AS day FROM prod_sale
    UNION ALL SELECT target_date FROM revenue_target
), days AS (
    SELECT unnest(generate_series(make_date(year(min(day)), 1, 1),
                                  make_date(year(max(day)), 12, 31), INTERVAL 1 DAY))::DATE AS Date
    FROM dates
)
SELECT Date, year(Date)::INT AS Year, quarter(Date)::INT AS Quarter, month(Date)::INT AS Month,
       date_trunc('month', Date)::DATE AS MonthStart, strftime(Date, '%Y-%m') AS MonthLabel
FROM days
