WITH RECURSIVE branches(member, top, kind) AS (
    SELECT employee_key, employee_key, if(manager_key != employee_key, 'ORPHAN', 'OK')
    FROM dim_employee
    WHERE manager_key IS NULL OR manager_key = employee_key
       OR manager_key NOT IN (SELECT employee_key FROM dim_employee)
    UNION SELECT employee_key, top, kind FROM branches JOIN dim_employee ON manager_key = member
)
SELECT coalesce(kind, if(employee_key IS NULL, 'UNASSIGNED', 'CYCLE')) AS Status, top AS TopKey,
       count(DISTINCT salesperson_key) AS Salespeople, count(*) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM prod_sale
LEFT JOIN dim_employee ON employee_key = salesperson_key
LEFT JOIN branches ON member = salesperson_key
GROUP BY 1, 2
