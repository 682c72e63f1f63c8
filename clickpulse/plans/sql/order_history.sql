-- Each user's orders with product name and line total, newest first.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT o.user_id, CAST(row_number() OVER (PARTITION BY o.user_id ORDER BY o.order_time DESC, o.order_id) AS INTEGER) AS seq,
       o.order_id, o.product_id, p.name, o.quantity, CAST(o.price * o.quantity AS DECIMAL(20,2)) AS line_total, o.order_time
FROM o JOIN p ON o.product_id = p.id WHERE o.user_id IS NOT NULL
