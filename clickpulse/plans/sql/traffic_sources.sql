-- Requests and percent per referring host.
WITH t AS (
  SELECT CASE WHEN http_referer IS NULL OR http_referer = '' THEN 'DIRECT'
              ELSE NULLIF(regexp_extract(http_referer, '^https?://([^/:?#]+)', 1), '') END AS source
  FROM access_log)
SELECT source, COUNT(*)::BIGINT AS hits, round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM access_log), 2) AS percent
FROM t GROUP BY source
