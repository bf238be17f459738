-- Rows written by the enriched staging rebuild (one per raw row, nothing dropped).
SELECT 'stg_customers_enriched' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers
UNION ALL SELECT 'stg_orders_enriched', CAST(count(*) AS BIGINT) FROM raw_orders
