WITH timely AS (
    SELECT DISTINCT event_id, event_ts, lower(trim(event_type, ' ')) AS kind, account_id, sku
    FROM activity_log
    WHERE event_ts BETWEEN received_ts - INTERVAL 2 HOUR AND received_ts + INTERVAL 2 HOUR
        AND account_id IS NOT NULL
        AND sku IS NOT NULL
)
SELECT event_id AS cart_id, account_id, sku, event_ts AS cart_ts
FROM timely AS cart
WHERE kind = 'cart' AND NOT EXISTS (
    SELECT 1
    FROM timely AS purchase
    WHERE purchase.kind = 'purchase'
        AND purchase.account_id = cart.account_id
        AND purchase.sku = cart.sku
        AND purchase.event_ts BETWEEN cart.event_ts AND cart.event_ts + INTERVAL 1 HOUR
)
