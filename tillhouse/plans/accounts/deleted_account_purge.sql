WITH deciding AS (
    SELECT account_id, change_type = 'delete' AS is_deleted
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT
    received_ts::DATE AS received_date,
    count(*) FILTER (is_deleted IS NOT TRUE) AS kept_rows,
    count(*) FILTER (is_deleted) AS removed_rows,
    count(DISTINCT account_id) FILTER (is_deleted) AS removed_accounts
FROM activity_log
LEFT JOIN deciding USING (account_id)
GROUP BY received_date
