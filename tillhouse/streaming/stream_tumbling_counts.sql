WITH timely AS (
    SELECT DISTINCT event_id, event_ts, lower(trim(event_type, ' ')) AS kind, amount
    FROM activity_log
    WHERE event_ts BETWEEN received_ts - INTERVAL 2 HOUR AND received_ts + INTERVAL 2 HOUR
)
SELECT
    date_trunc('hour', event_ts) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    kind,
    count(*) AS event_count,
    sum(coalesce(amount, 0)) AS amount_total
FROM timely
GROUP BY window_start, kind
