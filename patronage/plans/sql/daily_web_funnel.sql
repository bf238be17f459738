-- Daily events, funnel counts, anonymous events, visitors and converting customers.
-- uses: stg_web_events
SELECT CAST(event_timestamp AS DATE) AS event_date,
       count(*) AS events,
       count(CASE WHEN event_type = 'page_view' THEN 1 END) AS page_views,
       count(CASE WHEN event_type = 'add_to_cart' THEN 1 END) AS add_to_carts,
       count(CASE WHEN event_type = 'purchase' THEN 1 END) AS purchases,
       count(CASE WHEN customer_id IS NULL THEN 1 END) AS anonymous_events,
       count(DISTINCT customer_id) AS visitors,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN customer_id END) AS converting_customers
FROM stg_web_events
GROUP BY 1
