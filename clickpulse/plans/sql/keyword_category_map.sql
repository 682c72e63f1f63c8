-- Commonest category among each keyword's first five hits by numeric product id.
WITH q AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.session_id AS session_id, after.search_query AS search_query,
         make_timestamp(after.searched_at * 1000) AS searched_at
  FROM cdc_search_logs WHERE op IS NOT NULL AND after IS NOT NULL), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
kw AS (SELECT DISTINCT lower(trim(search_query)) AS keyword FROM q WHERE lower(trim(search_query)) <> ''),
k2 AS (SELECT keyword FROM kw WHERE NOT contains(keyword, '%')),
hits AS (SELECT DISTINCT k2.keyword, p.id AS product_id
         FROM k2 JOIN p ON contains(lower(p.name), k2.keyword) OR contains(lower(p.category), k2.keyword)),
ranked AS (SELECT keyword, product_id,
             row_number() OVER (PARTITION BY keyword ORDER BY TRY_CAST(product_id AS BIGINT), product_id) AS pos FROM hits),
f AS (SELECT r.keyword, p.category, COUNT(*) AS n, MIN(r.pos) AS first_pos
      FROM ranked r JOIN p ON r.product_id = p.id WHERE r.pos <= 5 AND p.category IS NOT NULL GROUP BY 1, 2),
best AS (SELECT keyword, arg_max(category, n * 1000000 - first_pos) AS category FROM f GROUP BY keyword)
SELECT k2.keyword, best.category FROM k2 LEFT JOIN best ON k2.keyword = best.keyword
