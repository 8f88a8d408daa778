SELECT date_trunc('month', invoice_date_key)::DATE AS MonthStart,
       count(*) FILTER (sent) AS SourceRows, count(*) FILTER (NOT sent) AS ProdRows,
       coalesce(sum(total_excluding_tax) FILTER (sent), 0)::DECIMAL(18,2) AS SourceRevenue,
       coalesce(sum(total_excluding_tax) FILTER (NOT sent), 0)::DECIMAL(18,2) AS ProdRevenue,
       coalesce(sum(profit) FILTER (sent), 0)::DECIMAL(18,2) AS SourceProfit,
       coalesce(sum(profit) FILTER (NOT sent), 0)::DECIMAL(18,2) AS ProdProfit,
       CASE WHEN ProdRows = 0 THEN 'NOT_LOADED' WHEN SourceRows = 0 THEN 'NOT_IN_SOURCE'
            WHEN (SourceRows, SourceRevenue, SourceProfit) = (ProdRows, ProdRevenue, ProdProfit)
            THEN 'MATCH' ELSE 'MISMATCH' END AS Status
FROM (SELECT *, true AS sent FROM source_sale UNION ALL SELECT *, false FROM prod_sale)
GROUP BY 1
