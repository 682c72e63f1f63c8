-- Rows surviving each successive validation test.
WITH t AS (SELECT session_id, endpoint, COALESCE(
    try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
    timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')),
    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'),
    CASE WHEN regexp_full_match(timestamp, '[0-9]{1,11}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000) END) AS event_time FROM access_log)
SELECT COUNT(*)::BIGINT AS total,
  COUNT(*) FILTER (WHERE session_id IS NOT NULL)::BIGINT AS with_session,
  COUNT(*) FILTER (WHERE trim(session_id) <> '')::BIGINT AS non_blank_session,
  COUNT(*) FILTER (WHERE trim(session_id) <> '' AND endpoint IS NOT NULL)::BIGINT AS with_endpoint,
  COUNT(*) FILTER (WHERE trim(session_id) <> '' AND endpoint IS NOT NULL AND event_time IS NOT NULL)::BIGINT AS with_time
FROM t
