-- Share of users who bought, per gender and age band.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), u AS (
  SELECT after.*
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_users WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
b AS (SELECT DISTINCT user_id FROM o WHERE user_id IS NOT NULL),
g AS (SELECT u.user_id, u.gender,
        CASE WHEN u.age < 20 THEN 'under 20' WHEN u.age < 30 THEN '20s' WHEN u.age < 40 THEN '30s'
             WHEN u.age < 50 THEN '40s' ELSE '50 and over' END AS age_group,
        CASE WHEN u.age < 20 THEN 1 WHEN u.age < 30 THEN 2 WHEN u.age < 40 THEN 3 WHEN u.age < 50 THEN 4 ELSE 5 END AS o,
        b.user_id AS buyer
      FROM u LEFT JOIN b ON u.user_id = b.user_id WHERE u.gender IS NOT NULL)
SELECT gender, age_group, round(COUNT(DISTINCT buyer) / COUNT(DISTINCT user_id), 2) AS purchase_rate
FROM g GROUP BY gender, age_group, o ORDER BY gender, o DESC
