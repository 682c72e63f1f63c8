-- Total sales from 2025-07-01 00:00:00 to 2025-07-31 00:00:00 inclusive, as text.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT format('{:,.2f}', CAST(round(COALESCE(SUM(price * quantity), 0), 2) AS DECIMAL(20,2))) AS total_sales
FROM o WHERE order_time >= TIMESTAMP '2025-07-01 00:00:00' AND order_time <= TIMESTAMP '2025-07-31 00:00:00'
