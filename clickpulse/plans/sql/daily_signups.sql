-- Distinct users changed per day of update time.
SELECT CAST(make_timestamp(after.updated_at) AS DATE) AS day, COUNT(DISTINCT after.user_id)::BIGINT AS users
FROM cdc_users WHERE after IS NOT NULL GROUP BY 1
