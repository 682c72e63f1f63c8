-- Endpoint and query text with the status code.
SELECT endpoint, query_params, status.member1 AS status_code FROM access_log
