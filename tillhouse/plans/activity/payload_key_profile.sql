WITH events AS (
    SELECT DISTINCT event_id, received_ts, lower(trim(event_type, ' ')) AS kind, payload
    FROM activity_log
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
)
SELECT
    kind,
    key AS payload_key,
    count(*) AS event_count,
    count(*) FILTER (type = 'NULL') AS null_count,
    min(received_ts) AS first_seen,
    max(received_ts) AS last_seen
FROM members
GROUP BY kind, key
