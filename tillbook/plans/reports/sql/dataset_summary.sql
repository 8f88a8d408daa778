SELECT count(DISTINCT sale_key) AS Transactions,
       min(invoice_date_key) AS FirstInvoiceDate, max(invoice_date_key) AS LastInvoiceDate,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       (sign(coalesce(sum(profit), 0)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(coalesce(sum(profit), 0)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(18,2) AS MarginPct,
       count(DISTINCT customer_key) AS Customers, count(DISTINCT stock_item_key) AS Products,
       count(DISTINCT salesperson_key) AS Salespeople,
       count(DISTINCT nullif(trim(sales_territory, ' '), '')) AS Territories
FROM prod_sale LEFT JOIN dim_city USING (city_key)
