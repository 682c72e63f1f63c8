-- Sales per category and percent of all sales.
WITH o AS (
  SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
         after.product_id AS product_id, TRY_CAST(after.price AS DECIMAL(10,2)) AS price,
         after.quantity AS quantity, make_timestamp(after.order_time) AS order_time
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_orders WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'), p AS (
  SELECT after.id AS id, after.name AS name, TRY_CAST(after.price AS DECIMAL(10,2)) AS price, after.category AS category
  FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY ts_ms DESC NULLS LAST, kafka_offset DESC) AS rn
        FROM cdc_products WHERE op IS NOT NULL) t
  WHERE rn = 1 AND op <> 'd'),
c AS (SELECT p.category, CAST(SUM(o.price * o.quantity) AS DECIMAL(20,2)) AS category_sales
      FROM o JOIN p ON o.product_id = p.id GROUP BY p.category),
t AS (SELECT SUM(price * quantity) AS total FROM o)
SELECT c.category, c.category_sales, CASE WHEN t.total <> 0 THEN CAST(CAST(round(100.0 * c.category_sales / t.total, 2) AS DECIMAL(20,2)) AS VARCHAR) || '%' END AS sales_ratio FROM c, t
