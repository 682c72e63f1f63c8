-- Change events landed per table (tombstones skipped).
SELECT 'cdc_users' AS topic, COUNT(*)::BIGINT AS rows FROM cdc_users WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_users_logs', COUNT(*) FROM cdc_users_logs WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_sessions', COUNT(*) FROM cdc_sessions WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_products', COUNT(*) FROM cdc_products WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_orders', COUNT(*) FROM cdc_orders WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_cart_logs', COUNT(*) FROM cdc_cart_logs WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_reviews', COUNT(*) FROM cdc_reviews WHERE op IS NOT NULL
UNION ALL SELECT 'cdc_search_logs', COUNT(*) FROM cdc_search_logs WHERE op IS NOT NULL
