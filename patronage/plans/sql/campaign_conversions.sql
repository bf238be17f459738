-- Visits, visitors and conversions per web campaign; a pause of more than 30 minutes ends a visit.
WITH events AS (
    SELECT customer_id, CAST(event_timestamp AS TIMESTAMP) AS moment, event_type,
           nullif(regexp_extract(page_url, '[?&]utm_campaign=([^&#]*)', 1), '') AS campaign
    FROM web_events WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL),
starts AS (
    SELECT *, coalesce(moment - lag(moment) OVER (PARTITION BY customer_id ORDER BY moment) > INTERVAL 30 MINUTE, false) AS new_visit
    FROM events),
numbered AS (
    SELECT *, count(*) FILTER (WHERE new_visit) OVER (PARTITION BY customer_id ORDER BY moment) AS visit FROM starts),
visits AS (
    SELECT customer_id, visit, count(*) FILTER (WHERE event_type = 'purchase') > 0 AS converted,
           min({'moment': moment, 'name': campaign}) FILTER (WHERE campaign IS NOT NULL) AS first_named
    FROM numbered GROUP BY customer_id, visit)
SELECT first_named.name AS campaign, count(*) AS visits, count(DISTINCT customer_id) AS visitors,
       count(*) FILTER (WHERE converted) AS converted_visits,
       count(*) FILTER (WHERE converted) / count(*) AS conversion_rate
FROM visits GROUP BY ALL
