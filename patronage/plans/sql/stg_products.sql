-- Typed product catalog.
SELECT product_id, name AS product_name, category, CAST(price AS DECIMAL(10,2)) AS price
FROM product_catalog
