-- Per product: buyers, repeat buyers and their share.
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
pb AS (SELECT product_id, user_id, COUNT(DISTINCT order_id) AS n FROM o WHERE user_id IS NOT NULL GROUP BY 1, 2),
pp AS (SELECT product_id, COUNT(*)::BIGINT AS buyers, COUNT(*) FILTER (WHERE n > 1)::BIGINT AS repeat_buyers FROM pb GROUP BY 1)
SELECT pp.product_id, p.name, pp.buyers, pp.repeat_buyers, CASE WHEN pp.buyers <> 0 THEN CAST(CAST(round(100.0 * pp.repeat_buyers / pp.buyers, 2) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS repeat_rate
FROM pp JOIN p ON pp.product_id = p.id
