-- Open cart lines with names, line totals and session totals.
WITH c AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.cart_id AS cart_id, after.session_id AS session_id,
         after.user_id AS user_id, after.product_id AS product_id, after.old_quantity AS old_quantity,
         after.new_quantity AS new_quantity, after.price AS price, after.event_type AS event_type,
         make_timestamp(after.event_time * 1000) AS event_time
  FROM cdc_cart_logs WHERE op IS NOT NULL AND after IS NOT NULL), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
l AS (SELECT * FROM (SELECT c.*, row_number() OVER (PARTITION BY cart_id ORDER BY event_time DESC NULLS LAST, log_id DESC) AS rn FROM c) t
      WHERE rn = 1 AND COALESCE(event_type, '') <> 'CHECKED_OUT' AND new_quantity > 0),
j AS (SELECT l.cart_id, l.session_id, l.product_id, p.name, l.new_quantity AS quantity,
             CAST(TRY_CAST(l.price AS DECIMAL(10,2)) * l.new_quantity AS DECIMAL(20,2)) AS line_total
      FROM l JOIN p ON l.product_id = p.id)
SELECT *, CAST(SUM(line_total) OVER (PARTITION BY session_id) AS DECIMAL(20,2)) AS session_total FROM j
