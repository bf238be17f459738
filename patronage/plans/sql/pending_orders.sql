-- Orders that are pending on all their rows, with their age on 2025-01-01.
SELECT order_id, min(order_date) AS order_date,
       date_diff('day', min(order_date), DATE '2025-01-01') AS days_since_order
FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING bool_and(coalesce(status = 'pending', false))
