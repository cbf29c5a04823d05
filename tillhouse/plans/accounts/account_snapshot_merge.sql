WITH deciding AS (
    SELECT *
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, change_id DESC) = 1
)
SELECT account_id, change_id, changed_ts, email, tier, market, referrer_id
FROM deciding
WHERE change_type <> 'delete'
