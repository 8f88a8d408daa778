SELECT salesperson_key AS SalespersonKey, nullif(trim(employee_name, ' '), '') AS Salesperson,
       count(DISTINCT sale_key) AS Transactions,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       rank() OVER (ORDER BY Revenue DESC) AS RevenueRank
FROM prod_sale LEFT JOIN dim_employee ON employee_key = salesperson_key
GROUP BY 1, 2
