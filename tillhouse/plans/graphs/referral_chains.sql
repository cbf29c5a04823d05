WITH RECURSIVE accounts AS (
    SELECT
        account_id,
        arg_max(referrer_id, (changed_ts, change_id)) FILTER (referrer_id IS NOT NULL) AS referrer
    FROM account_updates
    GROUP BY account_id
), roots AS (
    SELECT account_id AS id FROM accounts WHERE referrer IS NULL
    UNION
    SELECT referrer FROM accounts WHERE referrer NOT IN (SELECT account_id FROM accounts)
), traced AS (
    SELECT id, id AS root_id, 0::BIGINT AS depth FROM roots
    UNION ALL
    SELECT account_id, root_id, depth + 1 FROM traced JOIN accounts ON referrer = id
)
SELECT account_id, root_id, depth, root_id IS NULL AS loops
FROM accounts
LEFT JOIN traced ON id = account_id
