-- Ten users with the highest mean request time.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
seen AS (SELECT DISTINCT session_id, product_id FROM access_log WHERE session_id IS NOT NULL AND product_id IS NOT NULL),
rows AS (
  SELECT session_id, user_id, product_id, 'pageview' AS source, request_time.member1 AS request_time,
         status.member1 AS status, COALESCE(
    try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
    timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')),
    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'),
    CASE WHEN regexp_full_match(timestamp, '[0-9]{1,11}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000) END) AS t
  FROM access_log WHERE product_id IS NOT NULL
  UNION ALL
  SELECT session_id, user_id, product_id, 'order', 0.0, 200, t FROM (
    SELECT DISTINCT o.session_id, o.user_id, o.product_id, date_trunc('second', o.order_time) AS t
    FROM o WHERE EXISTS (SELECT 1 FROM seen WHERE seen.session_id = o.session_id AND seen.product_id = o.product_id)) x),
vr AS (SELECT * FROM rows WHERE session_id IS NOT NULL AND session_id NOT IN ('', 'anonymous')
       AND product_id IS NOT NULL AND product_id NOT IN ('', 'NULL')),
g AS (SELECT session_id, user_id, product_id, COUNT(*) FILTER (WHERE source = 'order') AS n_orders,
        COUNT(*) FILTER (WHERE source <> 'order') AS n_views, SUM(request_time) AS rt, MAX(t) AS last_t,
        COUNT(*) FILTER (WHERE status = 200) AS ok
      FROM vr GROUP BY session_id, user_id, product_id),
summary AS (
  SELECT session_id, CASE WHEN user_id IS NULL OR user_id = '' THEN 'guest' ELSE user_id END AS user_id, product_id,
    CASE WHEN n_orders > 0 THEN 'order' ELSE 'pageview' END AS event_type,
    CAST(CASE WHEN n_orders > 0 THEN n_orders ELSE n_views END AS INTEGER) AS event_count,
    round(rt, 3) AS total_request_time, strftime(last_t, '%Y-%m-%d %H:%M:%S') AS last_active_time,
    CAST(ok AS INTEGER) AS success_status
  FROM g),
mg AS (SELECT user_id, CAST(SUM(CASE WHEN event_type = 'order' THEN event_count ELSE 0 END) AS BIGINT) AS order_count,
         CAST(SUM(CASE WHEN event_type = 'pageview' THEN event_count ELSE 0 END) AS BIGINT) AS pageview_count,
         SUM(total_request_time) AS total_request_time, SUM(event_count) AS ev, MAX(last_active_time) AS last_active_time
       FROM summary GROUP BY user_id),
mart AS (SELECT user_id, order_count, pageview_count, total_request_time,
           CASE WHEN ev <> 0 THEN ((2 * CAST(round(total_request_time * 1000) AS BIGINT) + ev) // (2 * ev)) / 1000.0 END AS avg_request_time, last_active_time FROM mg),
m AS (SELECT *, order_count + pageview_count AS total_events FROM mart WHERE total_request_time > 0)
SELECT CAST(row_number() OVER (ORDER BY avg_request_time DESC, user_id) AS INTEGER) AS rank, user_id, avg_request_time, total_events
FROM m ORDER BY avg_request_time DESC, user_id LIMIT 10
