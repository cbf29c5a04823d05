WITH purchases AS (
    SELECT DISTINCT event_id AS purchase_id, account_id, amount, event_ts
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'purchase'
), clicks AS (
    SELECT account_id, event_ts AS click_ts, max(event_id) AS click_id
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'click' AND event_ts IS NOT NULL
    GROUP BY account_id, event_ts
)
SELECT
    purchase_id, purchases.account_id, amount, click_id,
    epoch_us(event_ts) - epoch_us(click_ts) AS lag_micros
FROM purchases
ASOF LEFT JOIN clicks ON purchases.account_id = clicks.account_id AND event_ts > click_ts
