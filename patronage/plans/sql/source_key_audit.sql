-- Key audit of each raw input: NULL keys, repeated keys, exact repeated rows.
WITH audits AS (
  SELECT 'raw_customers' AS table_name, 'customer_id' AS key_column, count(*) AS row_count,
         count(*) - count(customer_id) AS null_keys, count(DISTINCT customer_id) AS distinct_keys,
         (SELECT count(*) FROM (SELECT customer_id FROM raw_customers WHERE customer_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customers)) AS repeated_rows
  FROM raw_customers
  UNION ALL
  SELECT 'raw_orders', 'order_id', count(*), count(*) - count(order_id), count(DISTINCT order_id),
         (SELECT count(*) FROM (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders))
  FROM raw_orders
  UNION ALL
  SELECT 'customer_demographics', 'customer_id', count(*), count(*) - count(customer_id),
         count(DISTINCT customer_id),
         (SELECT count(*) FROM (SELECT customer_id FROM customer_demographics
                                WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_demographics))
  FROM customer_demographics
  UNION ALL
  SELECT 'product_catalog', 'product_id', count(*), count(*) - count(product_id),
         count(DISTINCT product_id),
         (SELECT count(*) FROM (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog))
  FROM product_catalog
  UNION ALL
  SELECT 'web_events', 'event_id', count(*), count(*) - count(event_id), count(DISTINCT event_id),
         (SELECT count(*) FROM (SELECT event_id FROM web_events WHERE event_id IS NOT NULL
                                GROUP BY 1 HAVING count(*) > 1)),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_events))
  FROM web_events
)
SELECT table_name, key_column, CAST(row_count AS BIGINT) AS row_count,
       CAST(null_keys AS BIGINT) AS null_keys, CAST(distinct_keys AS BIGINT) AS distinct_keys,
       CAST(repeated_keys AS BIGINT) AS repeated_keys, CAST(repeated_rows AS BIGINT) AS repeated_rows
FROM audits
