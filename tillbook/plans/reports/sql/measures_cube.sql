WITH sales AS (
    SELECT *, year(invoice_date_key)::INT AS Year,
           nullif(trim(sales_territory, ' '), '') AS Territory,
           nullif(trim(buying_group, ' '), '') AS BuyingGroup
    FROM prod_sale LEFT JOIN dim_city USING (city_key) LEFT JOIN dim_customer USING (customer_key)
)
SELECT grouping(Year) = 0 AS ByYear, grouping(Territory) = 0 AS ByTerritory,
       grouping(BuyingGroup) = 0 AS ByBuyingGroup, Year, Territory, BuyingGroup,
       count(DISTINCT sale_key) AS Transactions, coalesce(sum(quantity), 0)::BIGINT AS Quantity,
       coalesce(sum(total_chiller_items), 0)::BIGINT AS ChillerItems,
       coalesce(sum(total_dry_items), 0)::BIGINT AS DryItems,
       coalesce(sum(total_excluding_tax), 0)::DECIMAL(18,2) AS Revenue,
       coalesce(sum(profit), 0)::DECIMAL(18,2) AS Profit,
       (sign(coalesce(sum(profit), 0)) * sign(sum(total_excluding_tax)) * 0.01
        * ((abs(coalesce(sum(profit), 0)) * 2000000 + abs(sum(total_excluding_tax)) * 100)::HUGEINT
           // nullif(abs(sum(total_excluding_tax)) * 200, 0)::HUGEINT)
       )::DECIMAL(18,2) AS MarginPct
FROM sales GROUP BY CUBE (Year, Territory, BuyingGroup) HAVING count(*) > 0
