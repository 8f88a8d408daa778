WITH RECURSIVE climb(ancestor, descendant, above, visited) AS (
    SELECT employee_key, employee_key, manager_key, [employee_key] FROM dim_employee
    UNION ALL
    SELECT employee_key, descendant, manager_key, visited || [employee_key]
    FROM climb JOIN dim_employee ON employee_key = above
    WHERE NOT list_contains(visited, employee_key)
)
SELECT ancestor AS AncestorKey, descendant AS DescendantKey, (len(visited) - 1)::INT AS Distance
FROM climb
