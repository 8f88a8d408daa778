SELECT MonthStart, strftime(MonthStart, '%Y-%m') AS MonthLabel,
       (row_number() OVER (ORDER BY MonthStart DESC))::INT AS LoadOrder,
       count(*) AS SourceRows, coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue
FROM (SELECT *, date_trunc('month', invoice_date_key)::DATE AS MonthStart FROM source_sale) s
WHERE MonthStart IS NOT NULL
  AND NOT EXISTS (FROM prod_sale p WHERE date_trunc('month', p.invoice_date_key) = s.MonthStart)
GROUP BY MonthStart
