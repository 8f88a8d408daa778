WITH sales AS (
    SELECT 'staging' AS origin, * FROM staging_sale UNION ALL SELECT 'prod', * FROM prod_sale
), counts AS (
    SELECT Tier, count(origin) AS Sale, count(origin) AS vw_Sales_Base,
           count(DISTINCT [salesperson_key, year(invoice_date_key)]) FILTER (origin = Tier)
               AS vw_Salesperson_KPI,
           count(DISTINCT [city_key, salesperson_key, customer_key]) FILTER (origin = Tier)
               AS vw_Territory_Sales
    FROM (VALUES ('staging'), ('prod')) tiers(Tier) LEFT JOIN sales ON origin = Tier
    GROUP BY Tier
)
UNPIVOT counts ON COLUMNS(* EXCLUDE Tier) INTO NAME ViewName VALUE "Rows"
