-- One row per order change with an after image.
SELECT after.order_id AS order_id, after.user_id AS user_id, after.session_id AS session_id,
       after.product_id AS product_id, TRY_CAST(after.price AS DOUBLE) AS price, after.quantity AS quantity,
       make_timestamp(CAST(floor(after.order_time / 1000000) AS BIGINT) * 1000000) AS order_time, ts_ms
FROM cdc_orders WHERE after IS NOT NULL
