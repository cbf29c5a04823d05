WITH weeks AS (
    SELECT DISTINCT account_id, date_trunc('week', event_ts)::DATE AS week
    FROM activity_log
    WHERE account_id IS NOT NULL AND event_ts IS NOT NULL
), members AS (
    SELECT *, min(week) OVER (PARTITION BY account_id) AS first_week FROM weeks
), cells AS (
    SELECT
        first_week AS cohort_week,
        unnest(range(((SELECT max(week) FROM weeks) - first_week) // 7 + 1))::INT AS week_offset,
        count(DISTINCT account_id) AS cohort_size
    FROM members
    GROUP BY first_week
)
SELECT
    cohort_week, week_offset, cohort_size,
    count(account_id) AS active_accounts,
    count(account_id) / cohort_size AS retention
FROM cells
LEFT JOIN members ON first_week = cohort_week AND week = cohort_week + 7 * week_offset
GROUP BY cohort_week, week_offset, cohort_size
