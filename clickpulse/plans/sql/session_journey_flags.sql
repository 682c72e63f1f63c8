-- Per session: key-page flags and whether it has an order.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
f AS (
  SELECT session_id,
    MAX(CASE WHEN endpoint = '/home' THEN 1 ELSE 0 END) AS visited_home,
    MAX(CASE WHEN endpoint = '/cart/view' THEN 1 ELSE 0 END) AS viewed_cart,
    MAX(CASE WHEN endpoint = '/cart/add' THEN 1 ELSE 0 END) AS added_cart,
    MAX(CASE WHEN endpoint = '/login' THEN 1 ELSE 0 END) AS logged_in
  FROM access_log WHERE session_id IS NOT NULL GROUP BY session_id)
SELECT f.*, CASE WHEN f.session_id IN (SELECT session_id FROM o WHERE session_id IS NOT NULL) THEN 1 ELSE 0 END AS purchased
FROM f
