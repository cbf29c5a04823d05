SELECT DISTINCT
    event_id, event_ts, received_ts, account_id, device_id,
    event_type, sku, amount, latency_ms, payload
FROM activity_log
