WITH counts AS (
    SELECT column_name, value, count(*) AS copies
    FROM (SELECT COLUMNS(*)::VARCHAR FROM activity_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
)
SELECT
    column_name,
    coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (value IS NULL), 0)::BIGINT AS null_count,
    count(value) AS distinct_count,
    coalesce(max(copies) FILTER (value IS NOT NULL), 0) AS top_count,
    max(length(value)) FILTER (column_type = 'VARCHAR')::INTEGER AS max_length
FROM (DESCRIBE activity_log)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
