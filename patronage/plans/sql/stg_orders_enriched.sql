-- Orders with age in days at 2025-01-01 and a size band from the raw amount.
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       CAST(amount AS DECIMAL(10,2)) AS order_amount, status AS order_status,
       CAST(DATE '2025-01-01' - CAST(order_date AS DATE) AS BIGINT) AS days_since_order,
       CASE WHEN amount >= 300 THEN 'large' WHEN amount >= 100 THEN 'medium' ELSE 'small' END
           AS order_size_category
FROM raw_orders
