-- Typed orders: amount to the cent (ties away from zero), status renamed.
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       CAST(amount AS DECIMAL(10,2)) AS order_amount, status AS order_status
FROM raw_orders
