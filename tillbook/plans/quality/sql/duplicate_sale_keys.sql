SELECT sale_key AS SaleKey, count(*) AS Occurrences, count(DISTINCT s) AS Versions,
       count(DISTINCT date_trunc('month', invoice_date_key)::DATE) AS Months
FROM source_sale s GROUP BY 1 HAVING count(*) > 1
