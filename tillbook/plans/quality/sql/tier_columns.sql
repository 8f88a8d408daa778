WITH stored AS (
    SELECT replace(table_name, '_sale', '') AS Tier, ordinal_position::INT AS ORDINAL_POSITION,
           column_name AS COLUMN_NAME, replace(lower(data_type), 'integer', 'int') AS DATA_TYPE
    FROM information_schema.columns
    WHERE table_name IN ('source_sale', 'staging_sale', 'prod_sale')
)
SELECT *, EXISTS (FROM stored p WHERE p.Tier = 'prod' AND p.COLUMN_NAME = s.COLUMN_NAME
                  AND p.DATA_TYPE = s.DATA_TYPE) AS MatchesProd
FROM stored s
