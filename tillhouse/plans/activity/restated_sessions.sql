WITH events AS (
    SELECT DISTINCT event_id, event_ts, account_id, amount
    FROM activity_log
    WHERE event_ts IS NOT NULL AND account_id IS NOT NULL
), gaps AS (
    SELECT *, lag(event_ts) OVER (PARTITION BY account_id ORDER BY event_ts) AS previous_ts
    FROM events
), numbered AS (
    SELECT
        *,
        sum(CASE WHEN event_ts > previous_ts + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY account_id ORDER BY event_ts) AS session_number
    FROM gaps
)
SELECT
    account_id,
    min(event_ts) AS first_ts,
    max(event_ts) AS last_ts,
    count(*) AS event_count,
    sum(coalesce(amount, 0)) AS amount_total
FROM numbered
GROUP BY account_id, session_number
