WITH closed AS (
    SELECT date_trunc('month', invoice_date_key)::DATE AS MonthStart, count(*) AS ProdRows
    FROM prod_sale GROUP BY 1
)
SELECT MonthStart, count(*) AS LateRows,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS LateRevenue, ProdRows
FROM source_sale ANTI JOIN prod_sale USING (sale_key)
JOIN closed ON MonthStart = date_trunc('month', invoice_date_key)::DATE
GROUP BY MonthStart, ProdRows
