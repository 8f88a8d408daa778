SELECT sale_key AS SaleKey, city_key AS CityKey, customer_key AS CustomerKey,
       stock_item_key AS StockItemKey, invoice_date_key AS InvoiceDateKey,
       delivery_date_key AS DeliveryDateKey, salesperson_key AS SalespersonKey,
       quantity AS Quantity, total_excluding_tax AS TotalExcludingTax, profit AS Profit,
       total_chiller_items AS TotalChillerItems, total_dry_items AS TotalDryItems
FROM prod_sale
