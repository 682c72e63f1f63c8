-- Sessions with pre-login features and a known gender.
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
    search_keyword, product_id, query_params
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
         f.search_keyword, f.product_id, f.query_params
  FROM f LEFT JOIN sd ON f.session_id = sd.session_id
         LEFT JOIN ud ON ud.user_id = COALESCE(f.log_user_id, sd.session_user_id)), q AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.session_id AS session_id, after.search_query AS search_query,
         make_timestamp(after.searched_at * 1000) AS searched_at
  FROM cdc_search_logs WHERE op IS NOT NULL AND after IS NOT NULL), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), kw AS (SELECT DISTINCT lower(trim(search_query)) AS keyword FROM q WHERE lower(trim(search_query)) <> ''),
k2 AS (SELECT keyword FROM kw WHERE NOT contains(keyword, '%')),
hits AS (SELECT DISTINCT k2.keyword, p.id AS product_id
         FROM k2 JOIN p ON contains(lower(p.name), k2.keyword) OR contains(lower(p.category), k2.keyword)),
ranked AS (SELECT keyword, product_id,
             row_number() OVER (PARTITION BY keyword ORDER BY TRY_CAST(product_id AS BIGINT), product_id) AS pos FROM hits),
fk AS (SELECT r.keyword, p.category, COUNT(*) AS n, MIN(r.pos) AS first_pos
       FROM ranked r JOIN p ON r.product_id = p.id WHERE r.pos <= 5 AND p.category IS NOT NULL GROUP BY 1, 2),
kmap AS (SELECT keyword, arg_max(category, n * 1000000 - first_pos) AS category FROM fk GROUP BY keyword),
catf AS (
  SELECT facts.*, NULLIF(trim(regexp_replace(COALESCE(pp.category, kmap.category,
           CASE WHEN strpos(facts.query_params, 'name=') > 0 THEN regexp_extract(facts.query_params, 'name=([^&]*)', 1) END),
           '<[^>]*>', '', 'g')), '') AS category
  FROM facts
  LEFT JOIN p pp ON regexp_full_match(facts.product_id, '[0-9]+') AND facts.product_id = pp.id
  LEFT JOIN kmap ON lower(trim(facts.search_keyword)) = kmap.keyword),
nft AS (SELECT *, CASE WHEN split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) <> '/' AND suffix(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), '/') THEN left(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), length(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1)) - 1) ELSE split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) END AS cur, ((CASE WHEN split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) <> '/' AND suffix(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), '/') THEN left(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1), length(split_part(lower(trim(COALESCE(current_state, ''))), '?', 1)) - 1) ELSE split_part(lower(trim(COALESCE(current_state, ''))), '?', 1) END) IN ('/logout', '/delete_user') OR (CASE WHEN split_part(lower(trim(COALESCE(next_state, ''))), '?', 1) <> '/' AND suffix(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1), '/') THEN left(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1), length(split_part(lower(trim(COALESCE(next_state, ''))), '?', 1)) - 1) ELSE split_part(lower(trim(COALESCE(next_state, ''))), '?', 1) END) IN ('/logout', '/delete_user')) AS is_terminal FROM catf),
fl AS (SELECT session_id, MIN(page_depth) FILTER (WHERE NOT (log_user_id IS NULL OR trim(log_user_id) IN ('', '0', '-1', 'None', 'none', 'NULL', 'null', 'NaN', 'nan'))) AS login, MAX(page_depth) AS n FROM facts GROUP BY session_id),
pre AS (SELECT nft.* FROM nft JOIN fl USING (session_id)
        WHERE COALESCE(fl.login - 1, fl.n) >= 2 AND nft.page_depth <= COALESCE(fl.login - 1, fl.n)),
pf AS (
  SELECT session_id, COUNT(*)::BIGINT AS n_events, CAST(SUM(search_count) AS BIGINT) AS search_count_sum,
    CAST(SUM(cart_item_count) AS BIGINT) AS cart_item_count_sum, AVG(page_depth) AS page_depth_mean,
    AVG(last_action_elapsed) AS last_elapsed_mean, COUNT(DISTINCT cur)::BIGINT AS unique_pages,
    COUNT(DISTINCT category)::BIGINT AS unique_categories,
    CAST(hour(arg_min(event_time, page_depth)) AS INTEGER) AS start_hour,
    CAST(isodow(arg_min(event_time, page_depth)) - 1 AS INTEGER) AS start_weekday
  FROM pre GROUP BY session_id), demo AS (
  SELECT session_id,
    arg_min(CASE g WHEN 'F' THEN 0 WHEN 'M' THEN 1 END, page_depth) FILTER (WHERE g IN ('F', 'M')) AS gender,
    arg_min(age, page_depth) FILTER (WHERE NOT (log_user_id IS NULL OR trim(log_user_id) IN ('', '0', '-1', 'None', 'none', 'NULL', 'null', 'NaN', 'nan')) AND age IS NOT NULL) AS age
  FROM (SELECT *, CASE upper(trim(gender)) WHEN 'FEMALE' THEN 'F' WHEN 'MALE' THEN 'M' ELSE upper(trim(gender)) END AS g FROM facts) t
  GROUP BY session_id)
SELECT demo.session_id, CAST(demo.gender AS INTEGER) AS label, pf.* EXCLUDE (session_id)
FROM demo JOIN pf ON demo.session_id = pf.session_id WHERE demo.gender IS NOT NULL
