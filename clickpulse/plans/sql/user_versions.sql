-- Each change of a user but deletes, valid until the user's next change.
WITH once AS (
  SELECT msg_key, ts_ms, op, after FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_key, ts_ms ORDER BY kafka_offset DESC) AS rn
    FROM cdc_users WHERE op IS NOT NULL AND ts_ms IS NOT NULL) t WHERE rn = 1),
periods AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY msg_key ORDER BY ts_ms) AS until FROM once)
SELECT msg_key AS user_id, after.name AS name, after.email AS email, after.gender AS gender, after.age AS age,
       make_timestamp(ts_ms * 1000) AS valid_from, make_timestamp(until * 1000) AS valid_to
FROM periods WHERE op <> 'd'
