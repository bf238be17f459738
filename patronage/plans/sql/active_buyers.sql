-- Distinct buyers, and those who had never ordered before, per day, week and month.
WITH bought AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM raw_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
periods AS (
    SELECT *, unnest(['day', 'week', 'month']) AS period FROM bought),
dated AS (
    SELECT *, CAST(date_trunc(period, order_date) AS DATE) AS period_start FROM periods)
SELECT period, period_start, count(DISTINCT customer_id) AS active_buyers,
       count(DISTINCT customer_id) FILTER (WHERE first_date >= period_start) AS new_buyers
FROM dated GROUP BY period, period_start
