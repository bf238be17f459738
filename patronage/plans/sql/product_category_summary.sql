-- Listings, distinct products and price range per category.
-- uses: stg_products
SELECT category, count(*) AS listings, count(DISTINCT product_id) AS distinct_products,
       count(price) AS priced_listings, min(price) AS min_price, max(price) AS max_price,
       CASE WHEN count(price) > 0 THEN CAST(sum(price) AS DOUBLE) / count(price) END AS avg_price
FROM stg_products
GROUP BY category
