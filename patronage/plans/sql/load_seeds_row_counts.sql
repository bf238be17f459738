-- Rows stored by the seed load: one row per input table.
SELECT 'raw_customers' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM raw_customers
UNION ALL SELECT 'raw_orders', CAST(count(*) AS BIGINT) FROM raw_orders
