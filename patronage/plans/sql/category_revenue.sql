-- Monthly revenue, units and orders per product category; repeated lines count once.
WITH lines AS (SELECT DISTINCT * FROM order_lines),
months AS (
    SELECT order_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS order_month
    FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id),
categories AS (SELECT product_id, min(category) AS category FROM product_catalog GROUP BY product_id),
sums AS (
    SELECT order_month, category,
           CAST(sum(coalesce(quantity * unit_price, 0)) AS DECIMAL(30, 2)) AS revenue,
           CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units, count(DISTINCT lines.order_id) AS orders
    FROM lines LEFT JOIN months USING (order_id) LEFT JOIN categories USING (product_id)
    GROUP BY order_month, category)
SELECT *, CAST(revenue AS DOUBLE) / nullif(CAST(sum(revenue) OVER (PARTITION BY order_month) AS DOUBLE), 0)
       AS revenue_share
FROM sums
