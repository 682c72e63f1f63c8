-- Requests, errors and error share per endpoint.
WITH a AS (
  SELECT endpoint, COUNT(*)::BIGINT AS requests, COUNT(*) FILTER (WHERE status.member1 >= 400)::BIGINT AS errors
  FROM access_log GROUP BY endpoint)
SELECT endpoint, requests, errors, CASE WHEN requests <> 0 THEN CAST(CAST(round(100.0 * errors / requests, 2) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS error_rate FROM a
