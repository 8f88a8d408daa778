-- The result of one batch, in which the greatest of a key's differing rows wins.
SELECT sale_key AS SaleKey, invoice_date_key AS InvoiceDateKey, customer_key AS CustomerKey,
       total_excluding_tax AS TotalExcludingTax, profit AS Profit
FROM source_sale s
WHERE invoice_date_key IS NOT NULL AND NOT EXISTS (
        FROM prod_sale p
        WHERE date_trunc('month', p.invoice_date_key) = date_trunc('month', s.invoice_date_key))
  AND sale_key IS NOT NULL AND sale_key NOT IN (SELECT sale_key FROM prod_sale)
  AND NOT (list_count([city_key, customer_key, stock_item_key, salesperson_key]) < 4)
QUALIFY row_number() OVER (
    PARTITION BY sale_key
    ORDER BY city_key DESC, customer_key DESC, stock_item_key DESC, invoice_date_key DESC,
             delivery_date_key DESC, salesperson_key DESC, quantity DESC,
             total_excluding_tax DESC, profit DESC) = 1
