-- Distinct CREATED users per hour.
WITH h AS (
  SELECT DISTINCT ON (after.history_id) after.history_id AS history_id, after.user_id AS user_id, after.event_type AS event_type,
         make_timestamp(after.event_time * 1000) AS event_time
  FROM cdc_users_logs WHERE op IS NOT NULL AND after IS NOT NULL)
SELECT date_trunc('hour', event_time) AS hour, COUNT(DISTINCT user_id)::BIGINT AS new_users
FROM h WHERE event_type = 'CREATED' GROUP BY 1
