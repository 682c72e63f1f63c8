-- Every product with mean rating and review count.
WITH p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), r AS (
  SELECT DISTINCT ON (after.review_id) after.review_id AS review_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, after.rating AS rating, make_timestamp(after.review_time) AS review_time
  FROM cdc_reviews WHERE op IS NOT NULL AND after IS NOT NULL),
a AS (SELECT product_id, AVG(rating) AS avg_rating, COUNT(*)::BIGINT AS review_count FROM r GROUP BY product_id)
SELECT p.id, p.name, a.avg_rating, COALESCE(a.review_count, 0)::BIGINT AS review_count
FROM p LEFT JOIN a ON p.id = a.product_id
