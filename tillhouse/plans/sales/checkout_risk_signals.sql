WITH events AS (
    SELECT DISTINCT event_id, account_id, device_id, event_ts, received_ts, amount,
           lower(trim(event_type, ' ')) AS kind
    FROM activity_log
)
SELECT checkout_id, c.account_id,
       count(*) FILTER (event_ts >= placed_ts - INTERVAL 24 HOURS) AS events_24h,
       count(DISTINCT device_id) FILTER (event_ts >= placed_ts - INTERVAL 168 HOURS) AS devices_7d,
       coalesce(sum(amount) FILTER (kind = 'purchase' AND event_ts >= placed_ts - INTERVAL 672 HOURS),
                0)::DECIMAL(38, 2) AS spend_28d,
       (SELECT count(*) FROM checkouts earlier
        WHERE earlier.account_id = c.account_id AND earlier.placed_ts < c.placed_ts) AS earlier_checkouts,
       epoch_us(placed_ts) - epoch_us(max(event_ts)) AS idle_micros
FROM checkouts c
LEFT JOIN events e ON e.account_id = c.account_id AND event_ts < placed_ts AND received_ts < placed_ts
GROUP BY checkout_id, c.account_id, c.placed_ts
