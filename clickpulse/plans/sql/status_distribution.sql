-- Rows and percent of all rows per HTTP status.
SELECT status.member1 AS status, COUNT(*)::BIGINT AS row_count,
       round(100.0 * COUNT(*) / (SELECT COUNT(*) FROM access_log), 2) AS percent
FROM access_log GROUP BY status.member1
