SELECT salesperson_key AS SalespersonKey, year(invoice_date_key)::INT AS InvoiceYear,
       count(DISTINCT sale_key) AS TransactionCount,
       sum(total_excluding_tax)::DECIMAL(18,2) AS TotalRevenue,
       sum(profit)::DECIMAL(18,2) AS TotalProfit,
       (sign(sum(profit)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(sum(profit)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(5,2) AS ProfitMarginPct,
       rank() OVER (PARTITION BY InvoiceYear ORDER BY TotalRevenue DESC NULLS LAST)
           AS RevenueRankByYear
FROM prod_sale GROUP BY 1, 2
