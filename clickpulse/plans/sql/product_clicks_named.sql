-- Product clicks of catalog products, with names.
WITH p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
k AS (SELECT NULLIF(regexp_extract(query_params, 'id=([0-9]+)', 1), '') AS product_id, COUNT(*)::BIGINT AS click_count
      FROM access_log WHERE endpoint = '/product' GROUP BY 1)
SELECT k.product_id, p.name, k.click_count FROM k JOIN p ON k.product_id = p.id
