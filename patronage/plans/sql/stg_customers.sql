-- Typed customer register: one row per raw record.
SELECT customer_id, first_name, last_name, email, CAST(created_at AS DATE) AS signup_date
FROM raw_customers
