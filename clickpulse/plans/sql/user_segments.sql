-- Distinct current users per age decade and gender.
WITH u AS (
  SELECT after.*
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_users WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT CASE WHEN age IS NULL OR age < 10 THEN 'unknown' WHEN age < 20 THEN '10s' WHEN age < 30 THEN '20s'
            WHEN age < 40 THEN '30s' WHEN age < 50 THEN '40s' WHEN age < 60 THEN '50s' ELSE '60+' END AS age_band,
       gender, COUNT(DISTINCT user_id)::BIGINT AS users
FROM u GROUP BY 1, 2
