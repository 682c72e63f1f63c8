-- Actions of each kind and day in the log, the change streams or both.
WITH cl AS (
  SELECT trim(session_id) AS session_id, COALESCE(
    try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
    timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')),
    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'),
    CASE WHEN regexp_full_match(timestamp, '[0-9]{1,11}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000) END) AS event_time,
    CASE WHEN trim(user_id) <> '' THEN user_id END AS user_id, endpoint, method,
    COALESCE(status.member1, CASE WHEN regexp_full_match(status.member0, '[0-9]+') THEN TRY_CAST(status.member0 AS INTEGER) END) AS status,
    COALESCE(body_bytes_sent.member1, CASE WHEN regexp_full_match(body_bytes_sent.member0, '[0-9]+') THEN TRY_CAST(body_bytes_sent.member0 AS INTEGER) END) AS body_bytes,
    COALESCE(request_time.member1, TRY_CAST(request_time.member0 AS DOUBLE), 0.0) AS request_time,
    query_params,
    CASE WHEN endpoint = '/search' AND strpos(query_params, 'query=') > 0 THEN regexp_extract(query_params, 'query=([^&]*)', 1) END AS search_keyword,
    CASE WHEN trim(product_id) <> '' THEN product_id END AS product_id,
    http_referer, remote_addr, host
  FROM access_log),
ways AS (
  SELECT CASE endpoint WHEN '/cart/add' THEN 'cart_add' WHEN '/checkout' THEN 'checkout' WHEN '/add_review' THEN 'review'
         WHEN '/search' THEN 'search' END AS kind, trim(session_id) AS session_id, date_trunc('second', event_time) AS second, 1 AS log, 0 AS db
  FROM cl WHERE session_id <> '' AND endpoint IS NOT NULL AND event_time IS NOT NULL
  UNION ALL SELECT 'cart_add', trim(after.session_id), date_trunc('second', make_timestamp(after.event_time * 1000)), 0, 1
  FROM cdc_cart_logs WHERE op = 'c' AND after.event_type = 'ADDED'
  UNION ALL SELECT 'checkout', trim(after.session_id), date_trunc('second', make_timestamp(after.order_time)), 0, 1 FROM cdc_orders WHERE op = 'c'
  UNION ALL SELECT 'review', trim(after.session_id), date_trunc('second', make_timestamp(after.review_time)), 0, 1 FROM cdc_reviews WHERE op = 'c'
  UNION ALL SELECT 'search', trim(after.session_id), date_trunc('second', make_timestamp(after.searched_at * 1000)), 0, 1 FROM cdc_search_logs WHERE op = 'c'),
actions AS (
  SELECT kind, session_id, second, MAX(log) AS log, MAX(db) AS db FROM ways
  WHERE kind IS NOT NULL AND session_id <> '' AND second IS NOT NULL GROUP BY 1, 2, 3)
SELECT kind, CAST(second AS DATE) AS day, COUNT(*) FILTER (log + db = 2) AS in_both,
       COUNT(*) FILTER (db = 0) AS log_only, COUNT(*) FILTER (log = 0) AS database_only
FROM actions GROUP BY 1, 2
