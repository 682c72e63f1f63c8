-- Flat order change rows: before image if present, else after.
WITH t AS (SELECT CASE WHEN before IS NOT NULL THEN before ELSE after END AS img, op FROM cdc_orders WHERE op IS NOT NULL)
SELECT img.order_id AS order_id, img.user_id AS user_id, img.session_id AS session_id, img.product_id AS product_id,
       TRY_CAST(img.price AS DECIMAL(10,2)) AS price, img.quantity AS quantity,
       make_timestamp(img.order_time) AS order_time, op AS operation_type, op = 'd' AS is_deleted,
       date_trunc('minute', make_timestamp(img.order_time)) AS minute_time
FROM t
