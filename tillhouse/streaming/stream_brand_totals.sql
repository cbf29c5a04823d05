WITH purchases AS (
    SELECT DISTINCT event_id, event_ts, sku, amount
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'purchase'
)
SELECT
    brand,
    count(*) AS purchase_count,
    sum(coalesce(amount, 0)) AS amount_total,
    max(event_ts) AS last_event_ts
FROM purchases
LEFT JOIN products USING (sku)
GROUP BY brand
