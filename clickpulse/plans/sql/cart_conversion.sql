-- Per year and product: carts added, checked out, and the ratio.
WITH c AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.cart_id AS cart_id, after.session_id AS session_id,
         after.user_id AS user_id, after.product_id AS product_id, after.old_quantity AS old_quantity,
         after.new_quantity AS new_quantity, after.price AS price, after.event_type AS event_type,
         make_timestamp(after.event_time * 1000) AS event_time
  FROM cdc_cart_logs WHERE op IS NOT NULL AND after IS NOT NULL), o AS (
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
cop AS (
  SELECT c.log_id, c.cart_id, c.event_type, c.event_time, c.user_id, c.product_id, o.order_id, o.quantity,
         p.category, p.price AS product_price
  FROM c LEFT JOIN o ON c.user_id = o.user_id AND c.product_id = o.product_id
                     AND CAST(c.event_time AS DATE) = CAST(o.order_time AS DATE)
  JOIN p ON c.product_id = p.id),
a AS (SELECT CAST(year(event_time) AS INTEGER) AS year, product_id,
        COUNT(DISTINCT CASE WHEN event_type = 'ADDED' THEN cart_id END)::BIGINT AS added_carts,
        COUNT(DISTINCT CASE WHEN event_type = 'CHECKED_OUT' THEN cart_id END)::BIGINT AS checked_out_carts
      FROM cop GROUP BY 1, 2)
SELECT year, product_id, added_carts, checked_out_carts,
       CASE WHEN added_carts > 0 THEN 100.0 * checked_out_carts / added_carts END AS conversion
FROM a
