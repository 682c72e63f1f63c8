-- Session to user map; the newest create, read or update per session.
SELECT session_id, session_user_id FROM (
  SELECT after.session_id AS session_id, after.user_id AS session_user_id,
         row_number() OVER (PARTITION BY after.session_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
  FROM cdc_sessions WHERE op IN ('c', 'u', 'r') AND length(after.session_id) > 0) t
WHERE rn = 1
