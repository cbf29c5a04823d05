WITH events AS (
    SELECT DISTINCT event_id, event_ts, payload FROM activity_log
), objects AS (
    -- DuckDB also accepts trailing commas, NaN and infinities, which standard JSON does not.
    SELECT *, TRY_CAST(payload AS JSON) AS document
    FROM events
    WHERE json_type(TRY_CAST(payload AS JSON)) = 'OBJECT'
        AND NOT regexp_matches(
            regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        )
), members AS (
    SELECT objects.*, member.key, member.type, member.value
    FROM objects, json_each(document) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY event_id, member.key)
), typed AS (
    SELECT
        event_id,
        max(lower(value ->> '$')) FILTER (key = 'channel' AND type = 'VARCHAR') AS channel,
        max(value ->> '$') FILTER (key = 'q' AND type = 'VARCHAR') AS search_text,
        max(TRY_CAST(value AS INTEGER)) FILTER (key = 'qty' AND type LIKE '%BIGINT') AS qty,
        max(json_array_length(value)) FILTER (key = 'tags' AND type = 'ARRAY') AS tag_count
    FROM members
    GROUP BY event_id
), clients AS (
    SELECT event_id, CASE WHEN os.type = 'VARCHAR' THEN os.value ->> '$' END AS client_os
    FROM members, json_each(members.value) AS os
    WHERE members.key = 'client' AND members.type = 'OBJECT' AND os.key = 'os'
    QUALIFY os.id = max(os.id) OVER (PARTITION BY event_id)
)
SELECT
    event_id,
    date_trunc('hour', event_ts) AS event_hour,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'missing'
        WHEN event_id IN (SELECT event_id FROM objects) THEN 'ok'
        ELSE 'invalid'
    END AS payload_state,
    channel, client_os, search_text, qty, tag_count::INTEGER AS tag_count
FROM events
LEFT JOIN typed USING (event_id)
LEFT JOIN clients USING (event_id)
