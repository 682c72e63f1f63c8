-- Creation hours with at least two distinct sessions.
WITH s AS (
  SELECT after.session_id AS session_id, after.user_id AS user_id,
         make_timestamp(after.created_at) AS created_at, make_timestamp(after.login_time) AS login_time,
         make_timestamp(after.logout_time) AS logout_time, make_timestamp(after.last_active) AS last_active
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_sessions WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT date_trunc('hour', created_at) AS hour, COUNT(DISTINCT session_id)::BIGINT AS sessions
FROM s GROUP BY 1 HAVING COUNT(DISTINCT session_id) >= 2
