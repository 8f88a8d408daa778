WITH dates AS (
    SELECT unnest([invoice_date_key, delivery_date_key]) AS day FROM prod_sale
    UNION ALL SELECT target_date FROM revenue_target
), days AS (
    SELECT unnest(generate_series(make_date(year(min(day)), 1, 1),
                                  make_date(year(max(day)), 12, 31), INTERVAL 1 DAY))::DATE AS Date
    FROM dates
)
SELECT 'fact_sales' AS TableName, count(*) AS RowCount,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Amount, NULL::BIGINT AS Unnamed
FROM prod_sale
UNION ALL
SELECT 'fact_target', count(DISTINCT (salesperson_key, date_trunc('month', target_date))),
       coalesce(sum(target_revenue), 0)::DECIMAL(18,2), NULL
FROM revenue_target WHERE target_date IS NOT NULL
UNION ALL
SELECT 'dim_customer', count(*), NULL, count(*) - count(nullif(trim(customer_name, ' '), ''))
FROM dim_customer
UNION ALL
SELECT 'dim_stock_item', count(*), NULL, count(*) - count(nullif(trim(stock_item_name, ' '), ''))
FROM dim_stock_item
UNION ALL
SELECT 'dim_city', count(*), NULL, count(*) - count(nullif(trim(city_name, ' '), ''))
FROM dim_city
UNION ALL
SELECT 'dim_employee', count(*), NULL, count(*) - count(nullif(trim(employee_name, ' '), ''))
FROM dim_employee
UNION ALL
SELECT 'dim_date', count(*), NULL, NULL FROM days
