-- Closed sessions: first and last login date, count, mean whole seconds.
WITH s AS (
  SELECT after.session_id AS session_id, after.user_id AS user_id,
         make_timestamp(after.created_at) AS created_at, make_timestamp(after.login_time) AS login_time,
         make_timestamp(after.logout_time) AS logout_time, make_timestamp(after.last_active) AS last_active
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_sessions WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT MIN(CAST(login_time AS DATE)) AS first_login_date, MAX(CAST(login_time AS DATE)) AS last_login_date,
       COUNT(*)::BIGINT AS sessions, round(AVG(date_sub('second', login_time, logout_time)), 2) AS avg_seconds
FROM s WHERE login_time IS NOT NULL AND logout_time IS NOT NULL
