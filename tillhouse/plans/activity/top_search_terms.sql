WITH events AS (
    SELECT DISTINCT event_id, date_trunc('week', event_ts)::DATE AS week_start, payload
    FROM activity_log
    WHERE lower(trim(event_type, ' ')) = 'search' AND event_ts IS NOT NULL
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
), counts AS (
    SELECT
        week_start,
        trim(regexp_replace(lower(value ->> '$'), '[ \t\r\n]+', ' ', 'g'), ' ') AS term,
        count(*) AS search_count
    FROM members
    WHERE key = 'q' AND type = 'VARCHAR'
    GROUP BY week_start, term
)
SELECT week_start, row_number() OVER commonest_first::INTEGER AS term_rank, term, search_count
FROM counts
WHERE term <> ''
WINDOW commonest_first AS (PARTITION BY week_start ORDER BY search_count DESC, term)
QUALIFY term_rank <= 10
