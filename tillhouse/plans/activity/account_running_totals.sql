SELECT
    event_id,
    account_id,
    event_ts,
    row_number() OVER history AS event_number,
    sum(coalesce(amount, 0)) OVER history AS running_amount,
    epoch_us(event_ts) - epoch_us(lag(event_ts) OVER history) AS gap_micros
FROM (SELECT DISTINCT event_id, account_id, event_ts, amount FROM activity_log)
WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
WINDOW history AS (PARTITION BY account_id ORDER BY event_ts, event_id)
