-- Distinct session-table users per log day, 2025-07-01 to 2025-07-30 inclusive.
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
sd AS (
  SELECT session_id, session_user_id FROM (
    SELECT after.session_id AS session_id, after.user_id AS session_user_id,
           row_number() OVER (PARTITION BY after.session_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
    FROM cdc_sessions WHERE op IN ('c', 'u', 'r') AND length(after.session_id) > 0) t WHERE rn = 1)
SELECT CAST(cl.event_time AS DATE) AS day, COUNT(DISTINCT sd.session_user_id)::BIGINT AS active_users
FROM cl JOIN sd ON cl.session_id = sd.session_id
WHERE cl.session_id <> '' AND cl.endpoint IS NOT NULL AND cl.event_time IS NOT NULL
  AND CAST(cl.event_time AS DATE) BETWEEN DATE '2025-07-01' AND DATE '2025-07-30'
  AND sd.session_user_id IS NOT NULL
GROUP BY 1
