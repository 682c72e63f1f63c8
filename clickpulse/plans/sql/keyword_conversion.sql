-- Per keyword: searching sessions, those with an order, and the rate.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
s AS (SELECT DISTINCT regexp_extract(query_params, 'query=([^&]*)', 1) AS keyword, session_id
      FROM access_log WHERE endpoint = '/search' AND session_id IS NOT NULL AND strpos(query_params, 'query=') > 0),
b AS (SELECT DISTINCT session_id FROM o WHERE session_id IS NOT NULL),
k AS (SELECT s.keyword, COUNT(*)::BIGINT AS search_sessions, COUNT(b.session_id)::BIGINT AS order_sessions
      FROM s LEFT JOIN b ON s.session_id = b.session_id GROUP BY s.keyword)
SELECT keyword, search_sessions, order_sessions, CASE WHEN search_sessions <> 0 THEN CAST(CAST(round(100.0 * order_sessions / search_sessions, 2) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS conversion_rate
FROM k ORDER BY order_sessions / search_sessions DESC, keyword
