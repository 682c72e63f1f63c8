-- Sessions reaching /login over all sessions.
WITH a AS (
  SELECT COUNT(DISTINCT CASE WHEN endpoint = '/login' THEN session_id END)::BIGINT AS login_sessions,
         COUNT(DISTINCT session_id)::BIGINT AS total_sessions
  FROM access_log WHERE session_id IS NOT NULL)
SELECT login_sessions, total_sessions, CASE WHEN total_sessions <> 0 THEN CAST(CAST(round(100.0 * login_sessions / total_sessions, 2) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS login_rate FROM a
