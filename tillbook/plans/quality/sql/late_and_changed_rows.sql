WITH held AS (
    SELECT date_trunc('month', invoice_date_key)::DATE AS MonthStart, sale_key AS SaleKey,
           p AS held_row
    FROM prod_sale p WHERE invoice_date_key IS NOT NULL
), sent AS (
    SELECT DISTINCT date_trunc('month', invoice_date_key)::DATE AS MonthStart, sale_key AS SaleKey,
           s AS sent_row
    FROM source_sale s WHERE sale_key IS NOT NULL AND MonthStart IN (SELECT MonthStart FROM held)
)
SELECT MonthStart, SaleKey,
       CASE WHEN count(held.SaleKey) = 0 THEN 'LATE'
            WHEN count(sent.SaleKey) = 0 THEN 'DELETED' ELSE 'CHANGED' END AS Change,
       count(sent.SaleKey) AS SourceVersions,
       (coalesce(sum(sent_row.total_excluding_tax), 0)
        - coalesce(max(held_row.total_excluding_tax), 0))::DECIMAL(18,2) AS RevenueDifference
FROM sent FULL JOIN held USING (MonthStart, SaleKey)
GROUP BY 1, 2 HAVING bool_or(sent_row IS DISTINCT FROM held_row)
