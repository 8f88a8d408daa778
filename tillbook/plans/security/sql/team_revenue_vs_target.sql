WITH RECURSIVE teams(head, member) AS (
    SELECT employee_key, employee_key FROM dim_employee
    UNION SELECT head, employee_key FROM teams JOIN dim_employee ON manager_key = member
), ledger AS (
    SELECT salesperson_key, invoice_date_key AS day, total_excluding_tax AS sold,
           NULL::DECIMAL(18,2) AS planned
    FROM prod_sale WHERE invoice_date_key IS NOT NULL
    UNION ALL
    SELECT salesperson_key, target_date, NULL, target_revenue
    FROM revenue_target WHERE target_date IS NOT NULL
)
SELECT head AS EmployeeKey, year(day)::INT AS Year,
       coalesce(sum(sold), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(sold) FILTER (member = head), 0)::DECIMAL(18,2) AS OwnRevenue,
       sum(planned)::DECIMAL(18,2) AS Target,
       CASE WHEN Revenue >= Target THEN 'green' WHEN Revenue < Target THEN 'red' END AS Status
FROM teams JOIN ledger ON salesperson_key = member
GROUP BY 1, 2
