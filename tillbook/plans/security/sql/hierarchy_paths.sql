WITH RECURSIVE rooted(key, path) AS (
    SELECT employee_key, [employee_key]
    FROM dim_employee WHERE manager_key IS NULL OR manager_key = employee_key
    UNION ALL
    SELECT employee_key, path || [employee_key]
    FROM rooted JOIN dim_employee ON manager_key = key AND employee_key != key
), orphaned(key) AS (
    SELECT employee_key
    FROM dim_employee WHERE manager_key NOT IN (SELECT employee_key FROM dim_employee)
    UNION ALL SELECT employee_key FROM orphaned JOIN dim_employee ON manager_key = key
)
SELECT employee_key AS EmployeeKey,
       CASE WHEN path IS NOT NULL THEN 'OK'
            WHEN employee_key IN (FROM orphaned) THEN 'ORPHAN' ELSE 'CYCLE' END AS Status,
       path AS Path, path[1] AS RootKey, (len(path) - 1)::INT AS Depth
FROM dim_employee LEFT JOIN rooted ON key = employee_key
