-- Requests per minute and their running total.
WITH t AS (SELECT date_trunc('minute', COALESCE(
    try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'),
    timezone('UTC', try_strptime(timestamp, '%d/%b/%Y:%H:%M:%S %z')),
    try_strptime(timestamp, '%Y-%m-%dT%H:%M:%S.%gZ'),
    CASE WHEN regexp_full_match(timestamp, '[0-9]{1,11}') THEN make_timestamp(CAST(timestamp AS BIGINT) * 1000000) END)) AS minute FROM access_log WHERE session_id IS NOT NULL),
m AS (SELECT minute, COUNT(*)::BIGINT AS visits FROM t WHERE minute IS NOT NULL GROUP BY minute)
SELECT minute, visits, (SUM(visits) OVER (ORDER BY minute ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS cumulative
FROM m
