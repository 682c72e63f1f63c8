-- Pairs of products in the baskets of sessions.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
items AS (SELECT DISTINCT session_id, product_id FROM o WHERE trim(session_id) <> '' AND trim(product_id) <> ''),
n AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS baskets
  FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       CAST(baskets AS DOUBLE) * (SELECT COUNT(DISTINCT session_id) FROM items) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
