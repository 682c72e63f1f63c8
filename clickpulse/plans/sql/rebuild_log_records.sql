-- Records rebuilt from multi-line log files and typed.
WITH l AS (SELECT *, MAX(CASE WHEN starts_with(line, '{') THEN line_no END) OVER (PARTITION BY file_name ORDER BY line_no) AS start
           FROM log_lines WHERE trim(line) <> ''),
r AS (SELECT file_name, start AS line_no, string_agg(line, '' ORDER BY line_no) AS text FROM l WHERE start IS NOT NULL GROUP BY 1, 2),
g AS (SELECT * FROM r WHERE json_valid(text) AND json_type(text) = 'OBJECT' AND json_exists(text, '$."timestamp"') AND json_exists(text, '$."remote_addr"') AND json_exists(text, '$."request"') AND json_exists(text, '$."status"') AND json_exists(text, '$."body_bytes_sent"') AND json_exists(text, '$."http_referer"') AND json_exists(text, '$."session_id"') AND json_exists(text, '$."user_id"') AND json_exists(text, '$."request_time"') AND json_exists(text, '$."upstream_response_time"') AND json_exists(text, '$."endpoint"') AND json_exists(text, '$."method"') AND json_exists(text, '$."query_params"') AND json_exists(text, '$."product_id"') AND json_exists(text, '$."host"'))
SELECT file_name, line_no,
  strftime(timezone('UTC', try_strptime(text ->> 'timestamp', '%d/%b/%Y:%H:%M:%S %z')), '%Y-%m-%d %H:%M:%S') AS timestamp,
  text ->> 'session_id' AS session_id, text ->> 'user_id' AS user_id, text ->> 'endpoint' AS endpoint, text ->> 'method' AS method,
  TRY_CAST(text ->> 'status' AS INTEGER) AS status, TRY_CAST(text ->> 'body_bytes_sent' AS INTEGER) AS body_bytes_sent,
  TRY_CAST(text ->> 'request_time' AS DOUBLE) AS request_time, TRY_CAST(text ->> 'upstream_response_time' AS DOUBLE) AS upstream_response_time,
  text ->> 'query_params' AS query_params, text ->> 'product_id' AS product_id, text ->> 'host' AS host
FROM g
