WITH counts AS (
    SELECT lower(trim(event_type, ' ')) AS kind, date_trunc('hour', event_ts) AS hour_start,
           count(DISTINCT event_id) AS events
    FROM activity_log WHERE event_ts IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM counts
), filled AS (
    SELECT k.kind, h.hour_start, coalesce(events, 0) AS event_count
    FROM (SELECT DISTINCT kind FROM counts) k CROSS JOIN hours h
    LEFT JOIN counts c ON c.kind IS NOT DISTINCT FROM k.kind AND c.hour_start = h.hour_start
), compared AS (
    SELECT *, median(event_count) OVER earlier AS expected, mad(event_count::DOUBLE) OVER earlier AS spread
    FROM filled
    WINDOW earlier AS (PARTITION BY kind, hour(hour_start) ORDER BY hour_start
                       ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 28
)
SELECT *, CASE WHEN abs(event_count - expected) <= 5 * greatest(spread, 1) THEN 'normal'
               WHEN event_count > expected THEN 'spike' ELSE 'drop' END AS verdict
FROM compared
