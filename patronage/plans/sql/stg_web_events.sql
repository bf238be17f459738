-- Typed web events: text time read as a zone-less timestamp.
SELECT event_id, customer_id, event_type, page_url, CAST(event_timestamp AS TIMESTAMP) AS event_timestamp
FROM web_events
