-- Products whose lower-cased name or category contains each keyword.
WITH q AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.session_id AS session_id, after.search_query AS search_query,
         make_timestamp(after.searched_at * 1000) AS searched_at
  FROM cdc_search_logs WHERE op IS NOT NULL AND after IS NOT NULL), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
kw AS (SELECT DISTINCT lower(trim(search_query)) AS keyword FROM q WHERE lower(trim(search_query)) <> '')
SELECT DISTINCT kw.keyword, p.id AS product_id
FROM kw JOIN p ON contains(lower(p.name), kw.keyword) OR contains(lower(p.category), kw.keyword)
