-- Catalog products with a category.
WITH p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd')
SELECT category, id, name FROM p WHERE category IS NOT NULL
