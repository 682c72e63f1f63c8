-- Top ten products by views plus order rows.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
v AS (SELECT product_id, COUNT(*)::BIGINT AS views FROM access_log
      WHERE endpoint = '/product' AND product_id IS NOT NULL AND product_id <> '' GROUP BY product_id),
n AS (SELECT product_id, COUNT(*)::BIGINT AS orders FROM o WHERE product_id IS NOT NULL GROUP BY product_id),
sc AS (SELECT v.product_id, v.views, COALESCE(n.orders, 0)::BIGINT AS orders, (v.views + COALESCE(n.orders, 0))::BIGINT AS score
       FROM v LEFT JOIN n ON v.product_id = n.product_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, product_id) AS INTEGER) AS rank, product_id, views, orders, score
FROM sc ORDER BY score DESC, product_id LIMIT 10
