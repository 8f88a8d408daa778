WITH overall AS (
    SELECT salesperson_key,
           rank() OVER (ORDER BY coalesce(sum(total_excluding_tax), 0) DESC) AS OverallRank
    FROM prod_sale GROUP BY 1
), selected AS (
    SELECT year(invoice_date_key)::INT AS Year, nullif(trim(sales_territory, ' '), '') AS Territory,
           salesperson_key AS SalespersonKey,
           coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
    FROM prod_sale LEFT JOIN dim_city USING (city_key)
    WHERE invoice_date_key IS NOT NULL GROUP BY 1, 2, 3
)
SELECT selected.*,
       rank() OVER (PARTITION BY Year, Territory ORDER BY Revenue DESC) AS SelectionRank,
       OverallRank
FROM selected JOIN overall ON salesperson_key IS NOT DISTINCT FROM SalespersonKey
