-- Category-page hits per raw name= value.
SELECT CASE WHEN strpos(query_params, 'name=') > 0 THEN regexp_extract(query_params, 'name=([^&]*)', 1) END AS category,
       COUNT(*)::BIGINT AS views
FROM access_log WHERE endpoint = '/category' GROUP BY 1
