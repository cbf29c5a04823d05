WITH priced AS (
    SELECT
        placed_ts::DATE AS order_date,
        account_id,
        coalesce(
            list_sum([e.quantity * e.unit_price::DECIMAL(25, 2) FOR e IN basket]), 0
        ) AS total,
        (
            SELECT CASE WHEN change_type <> 'delete' THEN tier END
            FROM account_updates
            WHERE account_updates.account_id = checkouts.account_id AND changed_ts <= placed_ts
            ORDER BY changed_ts DESC, change_id DESC
            LIMIT 1
        ) AS known_tier,
        (
            SELECT arg_max(eur_rate, rate_date)
            FROM exchange_rates
            WHERE exchange_rates.currency = upper(trim(checkouts.currency, ' '))
                AND rate_date <= placed_ts::DATE
                AND eur_rate IS NOT NULL
        ) AS rate
    FROM checkouts
)
SELECT
    order_date,
    CASE WHEN account_id IS NULL THEN 'guest' ELSE coalesce(known_tier, 'unknown') END AS tier,
    count(*) AS checkout_count,
    count(*) FILTER (rate IS NULL) AS unconverted_count,
    coalesce(sum(round(total::DECIMAL(25, 2) * rate, 2)), 0) AS revenue_eur
FROM priced
GROUP BY order_date, tier
