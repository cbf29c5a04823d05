WITH histories AS (
    SELECT
        account_id,
        count(*) AS event_count,
        list_reduce(
            list({spikes: 0::BIGINT, level: latency_ms::BIGINT} ORDER BY event_ts, event_id),
            lambda so_far, event: {
                spikes: so_far.spikes + (event.level > 3 * so_far.level)::BIGINT,
                level: (3 * so_far.level + event.level) // 4
            }
        ) AS outcome
    FROM (SELECT DISTINCT event_id, account_id, event_ts, latency_ms FROM activity_log)
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL AND latency_ms >= 0
    GROUP BY account_id
)
SELECT account_id, event_count, outcome.spikes AS spike_count, outcome.level AS final_level
FROM histories
