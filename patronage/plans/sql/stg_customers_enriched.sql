-- Customers with tenure in days at 2025-01-01 and the email domain.
SELECT customer_id, first_name, last_name, email, CAST(created_at AS DATE) AS signup_date,
       CAST(DATE '2025-01-01' - CAST(created_at AS DATE) AS BIGINT) AS days_since_signup,
       split_part(email, '@', 2) AS email_domain
FROM raw_customers
