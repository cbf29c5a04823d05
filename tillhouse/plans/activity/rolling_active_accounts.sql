WITH days AS (
    SELECT DISTINCT account_id, event_ts::DATE AS day
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS activity_date
    FROM days
)
SELECT
    activity_date,
    count(DISTINCT account_id) FILTER (day = activity_date) AS active_1d,
    count(DISTINCT account_id) FILTER (day >= activity_date - 6) AS active_7d,
    count(DISTINCT account_id) AS active_28d
FROM calendar
LEFT JOIN days ON day BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
