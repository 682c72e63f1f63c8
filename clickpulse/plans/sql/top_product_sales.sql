-- Hourly sales of the ten products with the highest total sales.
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
  WHERE rn = 1 AND op <> 'd'),
t AS (SELECT product_id FROM o WHERE product_id IS NOT NULL GROUP BY product_id
      ORDER BY SUM(price * quantity) DESC NULLS LAST, product_id LIMIT 10)
SELECT o.product_id, p.name, date_trunc('hour', o.order_time) AS hour, CAST(SUM(o.price * o.quantity) AS DECIMAL(20,2)) AS revenue
FROM o LEFT JOIN p ON o.product_id = p.id
WHERE o.product_id IN (SELECT product_id FROM t) AND o.order_time IS NOT NULL
GROUP BY o.product_id, p.name, 3
