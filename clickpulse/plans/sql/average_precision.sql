-- Step-wise area under the precision-recall curve of the depth score.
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
v AS (SELECT *, CAST(floor(epoch_us(event_time) / 1000000) AS BIGINT) AS sec FROM cl
      WHERE session_id <> '' AND endpoint IS NOT NULL AND event_time IS NOT NULL),
x AS (SELECT *, lag(endpoint) OVER w AS pe, lag(sec) OVER w AS ps FROM v
      WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id, request_time)),
k AS (SELECT * FROM x WHERE ps IS NULL OR pe <> endpoint OR ps <> sec),
f AS (
  SELECT session_id, event_id, user_id AS log_user_id, endpoint AS current_state,
    SUM(CASE WHEN endpoint LIKE '/search%' THEN 1 ELSE 0 END) OVER wr AS search_count,
    SUM(CASE WHEN endpoint = '/cart/add' THEN 1 ELSE 0 END) OVER wr AS cart_item_count,
    row_number() OVER w AS page_depth,
    CAST(sec - COALESCE(lag(sec) OVER w, sec) AS DOUBLE) AS last_action_elapsed,
    lead(endpoint) OVER w AS next_state, event_time,
    CAST((SUM(CAST(round(request_time * 1000000) AS BIGINT)) OVER (PARTITION BY session_id) + 500 * COUNT(request_time) OVER (PARTITION BY session_id)) // (1000 * COUNT(request_time) OVER (PARTITION BY session_id)) AS DOUBLE) / 1000 AS avg_response_time,
    CAST(sec - MIN(sec) OVER (PARTITION BY session_id) AS DOUBLE) AS session_duration,
    search_keyword, product_id
  FROM k
  WINDOW w AS (PARTITION BY session_id ORDER BY event_time, event_id, request_time),
         wr AS (PARTITION BY session_id ORDER BY event_time, event_id, request_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
sd AS (
  SELECT session_id, session_user_id FROM (
    SELECT after.session_id AS session_id, after.user_id AS session_user_id,
           row_number() OVER (PARTITION BY after.session_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
    FROM cdc_sessions WHERE op IN ('c', 'u', 'r') AND length(after.session_id) > 0) t WHERE rn = 1),
ud AS (
  SELECT user_id, gender, age FROM (
    SELECT after.user_id AS user_id, after.gender AS gender, after.age AS age,
           row_number() OVER (PARTITION BY after.user_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
    FROM cdc_users
    WHERE op IN ('c', 'u', 'r') AND length(after.user_id) > 0 AND after.gender IN ('M', 'F')
      AND after.age BETWEEN 1 AND 120) t WHERE rn = 1),
facts AS (
  SELECT f.session_id, f.event_id, f.log_user_id, COALESCE(f.log_user_id, sd.session_user_id) AS user_id,
         ud.gender, ud.age, f.current_state, CAST(f.search_count AS BIGINT) AS search_count,
         CAST(f.cart_item_count AS BIGINT) AS cart_item_count, CAST(f.page_depth AS BIGINT) AS page_depth,
         f.last_action_elapsed, f.next_state, f.event_time, f.avg_response_time, f.session_duration,
         f.search_keyword, f.product_id
  FROM f LEFT JOIN sd ON f.session_id = sd.session_id
         LEFT JOIN ud ON ud.user_id = COALESCE(f.log_user_id, sd.session_user_id)),
nf AS (SELECT *, CASE WHEN split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) <> '/' AND suffix(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), '/') THEN left(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), length(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1)) - 1) ELSE split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) END AS cur, CASE WHEN split_part(lower(trim(COALESCE(next_state, ''))), '?', 1) <> '/' AND suffix(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1), '/') THEN left(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1), length(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1)) - 1) ELSE split_part(lower(trim(COALESCE(next_state, ''))), '?', 1) END AS nxt FROM facts),
nft AS (SELECT *, (cur IN ('/logout', '/delete_user') OR nxt IN ('/logout', '/delete_user')) AS is_terminal FROM nf), lab AS (SELECT session_id, MAX(CASE WHEN is_terminal THEN 1 ELSE 0 END) AS label FROM nft GROUP BY session_id),
sc AS (SELECT lab.session_id, lab.label, least(m.d, 20) / 20.0 AS score,
              CASE WHEN least(m.d, 20) / 20.0 >= 0.5 THEN 1 ELSE 0 END AS prediction
       FROM lab JOIN (SELECT session_id, MAX(page_depth) AS d FROM facts GROUP BY session_id) m USING (session_id)),
d AS (SELECT score, COUNT(*) FILTER (WHERE label = 1) AS pos, COUNT(*) AS n FROM sc GROUP BY score),
c AS (SELECT score, pos, SUM(pos) OVER (ORDER BY score DESC) AS tp, SUM(n) OVER (ORDER BY score DESC) AS k FROM d),
t AS (SELECT SUM(pos) AS p FROM d)
SELECT CASE WHEN t.p > 0 THEN SUM(c.pos / t.p * c.tp / c.k) END AS average_precision FROM c, t GROUP BY t.p
