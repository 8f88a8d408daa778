WITH customers AS (
    SELECT customer_key AS CustomerKey, nullif(trim(customer_name, ' '), '') AS Customer,
           nullif(trim(buying_group, ' '), '') AS BuyingGroup,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
           coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit
    FROM prod_sale LEFT JOIN dim_customer USING (customer_key)
    WHERE customer_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT (row_number() OVER (ORDER BY Revenue DESC, CustomerKey))::INT AS Position, *
FROM customers QUALIFY "Position" <= 20
