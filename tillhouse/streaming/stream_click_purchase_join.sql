WITH timely AS (
    SELECT DISTINCT
        event_id, event_ts, lower(trim(event_type, ' ')) AS kind, account_id, sku, amount
    FROM activity_log
    WHERE event_ts BETWEEN received_ts - INTERVAL 2 HOUR AND received_ts + INTERVAL 2 HOUR
)
SELECT
    click.event_id AS click_id,
    purchase.event_id AS purchase_id,
    account_id,
    sku,
    purchase.amount,
    epoch_us(purchase.event_ts) - epoch_us(click.event_ts) AS lag_micros
FROM timely AS click
JOIN timely AS purchase USING (account_id, sku)
WHERE click.kind = 'click'
    AND purchase.kind = 'purchase'
    AND purchase.event_ts BETWEEN click.event_ts AND click.event_ts + INTERVAL 1 HOUR
