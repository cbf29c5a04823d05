-- levenshtein counts bytes, so each pair's characters are first replaced by ASCII ones.
WITH current AS (
    SELECT account_id, change_type, lower(trim(email, ' ')) AS address FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_ts DESC, change_id DESC) = 1
), used AS (
    SELECT account_id, split_part(address, '@', 1) AS mailbox, split_part(address, '@', 2) AS domain
    FROM current WHERE change_type <> 'delete' AND regexp_full_match(address, '[^@]+@[^@]+')
), pairs AS (
    SELECT a.account_id, b.account_id AS match_id, a.domain = b.domain AS same_domain,
           regexp_replace(a.mailbox || b.mailbox, '[\x00-\x7F]', '', 'g') AS wide,
           levenshtein(translate(a.mailbox, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(b.mailbox, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')) AS edits
    FROM used a JOIN used b
      ON a.account_id <> b.account_id AND abs(length(a.mailbox) - length(b.mailbox)) <= 2
), best AS (
    SELECT * FROM pairs WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY edits, same_domain DESC, match_id) = 1
)
SELECT account_id, match_id, edits::INTEGER AS edit_distance FROM used LEFT JOIN best USING (account_id)
