SELECT
    received_ts::DATE AS received_date,
    count(DISTINCT event_id) AS event_count,
    count(*) - count(DISTINCT event_id) AS copy_count,
    count(DISTINCT event_id) FILTER (event_ts < received_ts - INTERVAL 2 HOUR) AS late_count,
    count(DISTINCT event_id) FILTER (event_ts > received_ts + INTERVAL 2 HOUR) AS early_count,
    count(DISTINCT event_id) FILTER (event_ts IS NULL) AS untimed_count,
    max(epoch_us(received_ts) - epoch_us(event_ts)) AS longest_delay_micros
FROM activity_log
GROUP BY received_date
