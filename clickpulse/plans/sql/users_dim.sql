-- Valid user dimension; the newest valid candidate per user, deletes ignored.
SELECT user_id, gender, age FROM (
  SELECT after.user_id AS user_id, after.gender AS gender, after.age AS age,
         row_number() OVER (PARTITION BY after.user_id ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
  FROM cdc_users
  WHERE op IN ('c', 'u', 'r') AND length(after.user_id) > 0 AND after.gender IN ('M', 'F')
    AND after.age BETWEEN 1 AND 120) t
WHERE rn = 1
