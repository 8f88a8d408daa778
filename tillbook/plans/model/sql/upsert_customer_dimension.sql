WITH versions AS (
    SELECT customer_key, customer_name, buying_group, updated_at, true AS stored, 0 AS position
    FROM dim_customer
    UNION ALL
    SELECT customer_key, customer_name, buying_group, updated_at, false, extract_row_id
    FROM customer_extract WHERE customer_key IS NOT NULL
)
SELECT customer_key AS CustomerKey, nullif(trim(customer_name, ' '), '') AS Customer,
       nullif(trim(buying_group, ' '), '') AS BuyingGroup,
       CASE WHEN stored THEN 'KEPT'
            WHEN bool_or(stored) OVER (PARTITION BY customer_key) THEN 'UPDATED'
            ELSE 'INSERTED' END AS Action
FROM versions
QUALIFY row_number() OVER (
    PARTITION BY customer_key ORDER BY updated_at DESC NULLS LAST, stored DESC, position DESC) = 1
