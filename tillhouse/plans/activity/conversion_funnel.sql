WITH events AS (
    SELECT account_id, event_ts, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), entries AS (
    SELECT account_id, min(event_ts) AS entry_ts FROM events WHERE kind = 'view' GROUP BY account_id
), carts AS (
    SELECT account_id, min(event_ts) AS cart_ts
    FROM events JOIN entries USING (account_id)
    WHERE kind = 'cart' AND event_ts > entry_ts AND event_ts <= entry_ts + INTERVAL 168 HOUR
    GROUP BY account_id
), purchases AS (
    SELECT account_id, min(event_ts) AS purchase_ts
    FROM events JOIN entries USING (account_id) JOIN carts USING (account_id)
    WHERE kind = 'purchase' AND event_ts > cart_ts AND event_ts <= entry_ts + INTERVAL 168 HOUR
    GROUP BY account_id
)
SELECT
    entry_ts::DATE AS entry_date,
    count(*) AS viewed,
    count(cart_ts) AS carted,
    count(purchase_ts) AS purchased
FROM entries
LEFT JOIN carts USING (account_id)
LEFT JOIN purchases USING (account_id)
GROUP BY entry_date
