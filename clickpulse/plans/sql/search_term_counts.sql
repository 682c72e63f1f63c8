-- Rows per stored search query.
WITH q AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.session_id AS session_id, after.search_query AS search_query,
         make_timestamp(after.searched_at * 1000) AS searched_at
  FROM cdc_search_logs WHERE op IS NOT NULL AND after IS NOT NULL)
SELECT search_query, COUNT(*)::BIGINT AS searches FROM q GROUP BY search_query
