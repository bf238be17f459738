-- Rows stored by the external-source load.
SELECT 'product_catalog' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM product_catalog
UNION ALL SELECT 'web_events', CAST(count(*) AS BIGINT) FROM web_events
UNION ALL SELECT 'customer_demographics', CAST(count(*) AS BIGINT) FROM customer_demographics
