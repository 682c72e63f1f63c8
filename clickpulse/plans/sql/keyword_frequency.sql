-- Searches per raw keyword.
SELECT CASE WHEN strpos(query_params, 'query=') > 0 THEN regexp_extract(query_params, 'query=([^&]*)', 1) END AS keyword,
       COUNT(*)::BIGINT AS searches
FROM access_log WHERE endpoint = '/search' GROUP BY 1
