-- Order rows per minute, user and product for known users.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), u AS (
  SELECT after.*
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_users WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT date_trunc('minute', o.order_time) AS minute, o.user_id, o.product_id, u.gender, u.age, COUNT(*)::BIGINT AS order_rows
FROM o JOIN u ON o.user_id = u.user_id GROUP BY 1, 2, 3, 4, 5
