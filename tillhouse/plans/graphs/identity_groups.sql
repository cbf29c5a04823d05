WITH RECURSIVE uses AS (
    SELECT DISTINCT account_id, device_id FROM activity_log WHERE account_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.account_id AS here, b.account_id AS there
    FROM uses AS a
    JOIN uses AS b USING (device_id)
), reach AS (
    SELECT account_id, account_id AS other FROM uses
    UNION
    SELECT account_id, there FROM reach JOIN links ON here = other
)
SELECT account_id, min(other) AS group_id, count(*) AS group_size
FROM reach
GROUP BY account_id
