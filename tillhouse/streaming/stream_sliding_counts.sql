WITH timely AS (
    SELECT DISTINCT event_id, event_ts, lower(trim(event_type, ' ')) AS kind
    FROM activity_log
    WHERE event_ts BETWEEN received_ts - INTERVAL 2 HOUR AND received_ts + INTERVAL 2 HOUR
), windowed AS (
    SELECT
        time_bucket(INTERVAL 15 MINUTE, event_ts)
            - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        kind
    FROM timely
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS event_count,
    count(*) FILTER (kind = 'error') AS error_count
FROM windowed
GROUP BY window_start
