WITH split AS (
    SELECT
        line_id,
        regexp_full_match(raw_line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){4}') AS is_whole,
        [
            CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS fields
    FROM payment_lines
), checked AS (
    SELECT
        line_id,
        fields,
        CASE
            WHEN is_whole IS NOT TRUE THEN 'bad_shape'
            WHEN fields[1] = '' OR fields[2] = '' THEN 'bad_ref'
            WHEN NOT regexp_matches(fields[3], '^\d{4}-') OR fields[3] LIKE '0000%'
                OR strftime(TRY_CAST(fields[3] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
                    IS DISTINCT FROM fields[3]
                THEN 'bad_time'
            WHEN NOT regexp_full_match(fields[4], '-?\d{1,10}\.\d\d') THEN 'bad_amount'
            ELSE 'ok'
        END AS status
    FROM split
), payments AS (
    SELECT
        line_id,
        fields[1] AS payment_ref,
        fields[2] AS order_ref,
        TRY_CAST(fields[3] AS TIMESTAMP) AS paid_ts,
        TRY_CAST(fields[4] AS DECIMAL(12, 2)) AS amount,
        nullif(fields[5], '') AS memo
    FROM checked
    WHERE status = 'ok'
)
SELECT line_id, status, payment_ref, order_ref, paid_ts, amount, memo
FROM checked
LEFT JOIN payments USING (line_id)
