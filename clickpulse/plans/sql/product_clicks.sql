-- Product-page hits per product id from the query text.
SELECT NULLIF(regexp_extract(query_params, 'id=([0-9]+)', 1), '') AS product_id, COUNT(*)::BIGINT AS click_count
FROM access_log WHERE endpoint = '/product' GROUP BY 1
