-- The five newest reviews per product with the reviewer's name.
WITH r AS (
  SELECT DISTINCT ON (after.review_id) after.review_id AS review_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, after.rating AS rating, make_timestamp(after.review_time) AS review_time
  FROM cdc_reviews WHERE op IS NOT NULL AND after IS NOT NULL), u AS (
  SELECT after.*
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_users WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
j AS (SELECT r.product_id, r.review_id, u.name AS user_name, r.rating, r.review_time,
             row_number() OVER (PARTITION BY r.product_id ORDER BY r.review_time DESC, r.review_id) AS rank
      FROM r JOIN u ON r.user_id = u.user_id)
SELECT product_id, CAST(rank AS INTEGER) AS rank, review_id, user_name, rating, review_time FROM j WHERE rank <= 5
