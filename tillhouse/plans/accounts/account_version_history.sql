WITH changes AS (
    SELECT account_id, changed_ts, tier, market, change_type <> 'delete' AS is_live
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_ts ORDER BY change_id DESC) = 1
), turns AS (
    SELECT *
    FROM changes
    WINDOW history AS (PARTITION BY account_id ORDER BY changed_ts)
    QUALIFY NOT is_live
        OR NOT lag(is_live, 1, false) OVER history
        OR tier IS DISTINCT FROM lag(tier) OVER history
        OR market IS DISTINCT FROM lag(market) OVER history
), periods AS (
    SELECT *, lead(changed_ts) OVER (PARTITION BY account_id ORDER BY changed_ts) AS valid_to
    FROM turns
)
SELECT
    account_id,
    row_number() OVER (PARTITION BY account_id ORDER BY changed_ts) AS version_number,
    tier, market, changed_ts AS valid_from, valid_to
FROM periods
WHERE is_live
