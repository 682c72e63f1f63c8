-- Product-view, cart-add and checkout request counts.
SELECT s.stage, COUNT(l.endpoint)::BIGINT AS event_count
FROM (VALUES ('Pageview', '/product'), ('CartAdd', '/cart/add'), ('Checkout', '/checkout')) s(stage, ep)
LEFT JOIN access_log l ON l.endpoint = s.ep
GROUP BY s.stage
