SELECT
    event_ts::DATE AS event_date,
    lower(trim(event_type, ' ')) AS kind,
    count(*) AS event_count,
    count(DISTINCT account_id) AS account_count,
    sum(coalesce(amount, 0)) AS amount_total
FROM (SELECT DISTINCT event_id, event_ts, event_type, account_id, amount FROM activity_log)
GROUP BY event_date, kind
