-- Current users table after merging all user changes.
WITH u AS (
  SELECT after.*
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_users WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT * FROM u
