WITH signed_out AS (
    SELECT DISTINCT event_id, device_id, event_ts FROM activity_log WHERE account_id IS NULL
), uses AS (
    SELECT device_id, event_ts AS use_ts, arg_max(account_id, event_id) AS likely_account_id
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
    GROUP BY device_id, event_ts
)
SELECT
    event_id, signed_out.device_id, likely_account_id,
    epoch_us(event_ts) - epoch_us(use_ts) AS idle_micros
FROM signed_out
ASOF LEFT JOIN uses ON signed_out.device_id = uses.device_id AND event_ts >= use_ts
