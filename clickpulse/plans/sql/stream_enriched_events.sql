-- Each request once, with its own or its session's user and that user's gender and age.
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
  , sha256(concat_ws('|', COALESCE(timestamp, ''), COALESCE(remote_addr, ''), COALESCE(request, ''), COALESCE(CAST(status.member1 AS VARCHAR), status.member0, ''), COALESCE(CAST(body_bytes_sent.member1 AS VARCHAR), body_bytes_sent.member0, ''), COALESCE(http_referer, ''), COALESCE(session_id, ''), COALESCE(user_id, ''), COALESCE(endpoint, ''), COALESCE(method, ''), COALESCE(query_params, ''), COALESCE(product_id, ''), COALESCE(host, ''))) AS event_id
  FROM access_log),
ev AS (
  SELECT DISTINCT session_id, event_id, event_time, endpoint, product_id, user_id AS own_user
  FROM cl WHERE session_id <> '' AND endpoint IS NOT NULL AND event_time IS NOT NULL),
ud AS (
SELECT user_id, gender, age FROM (
  SELECT after.user_id AS user_id, after.gender AS gender, after.age AS age,
         row_number() OVER (PARTITION BY after.user_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
  FROM cdc_users
  WHERE op IN ('c', 'u', 'r') AND length(after.user_id) > 0 AND after.gender IN ('M', 'F')
    AND after.age BETWEEN 1 AND 120) t
WHERE rn = 1),
sd AS (
SELECT session_id, session_user_id FROM (
  SELECT after.session_id AS session_id, after.user_id AS session_user_id,
         row_number() OVER (PARTITION BY after.session_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
  FROM cdc_sessions WHERE op IN ('c', 'u', 'r') AND length(after.session_id) > 0) t
WHERE rn = 1),
named AS (
  SELECT ev.*, COALESCE(own_user, session_user_id) AS user_id FROM ev LEFT JOIN sd USING (session_id))
SELECT session_id, event_id, event_time, endpoint, product_id, user_id, gender, age
FROM named LEFT JOIN ud USING (user_id)
