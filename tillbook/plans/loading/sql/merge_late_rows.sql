WITH usable AS (
    FROM (FROM (SELECT DISTINCT * FROM source_sale)
          QUALIFY count(*) OVER (PARTITION BY sale_key) = 1)
    WHERE sale_key IS NOT NULL
      AND NOT (list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
      AND date_trunc('month', invoice_date_key)::DATE
          IN (SELECT date_trunc('month', invoice_date_key)::DATE FROM prod_sale)
), changes AS (
    FROM usable EXCEPT FROM prod_sale
), merged AS (
    SELECT *, if(sale_key IN (SELECT sale_key FROM prod_sale), 'UPDATED', 'INSERTED') AS Action
    FROM changes
    UNION ALL SELECT *, 'KEPT' FROM prod_sale ANTI JOIN changes USING (sale_key)
)
SELECT sale_key AS SaleKey, customer_key AS CustomerKey, invoice_date_key AS InvoiceDateKey,
       delivery_date_key AS DeliveryDateKey, quantity AS Quantity,
       total_excluding_tax AS TotalExcludingTax, profit AS Profit, Action
FROM merged
