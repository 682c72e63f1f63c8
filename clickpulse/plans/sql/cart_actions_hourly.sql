-- Cart events per hour and action.
WITH c AS (
  SELECT DISTINCT ON (after.log_id) after.log_id AS log_id, after.cart_id AS cart_id, after.session_id AS session_id,
         after.user_id AS user_id, after.product_id AS product_id, after.old_quantity AS old_quantity,
         after.new_quantity AS new_quantity, after.price AS price, after.event_type AS event_type,
         make_timestamp(after.event_time * 1000) AS event_time
  FROM cdc_cart_logs WHERE op IS NOT NULL AND after IS NOT NULL)
SELECT date_trunc('hour', event_time) AS hour,
       CASE WHEN event_type IN ('ADDED', 'UPDATED', 'REMOVED', 'CHECKED_OUT') THEN event_type ELSE 'other' END AS action,
       COUNT(cart_id)::BIGINT AS events
FROM c GROUP BY 1, 2
