WITH starts AS (
    SELECT account_id, placed_ts::DATE AS started, shipping.market AS market
    FROM checkouts WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY placed_ts, checkout_id) = 1
), accounts AS (
    SELECT market, min(c.placed_ts) IS NOT NULL AS repeats,
           coalesce(min(c.placed_ts), (SELECT max(placed_ts) FROM checkouts))::DATE - started AS days
    FROM starts s LEFT JOIN checkouts c ON c.account_id = s.account_id AND c.placed_ts::DATE > started
    GROUP BY s.account_id, market, started
), durations AS (
    SELECT market, days::INTEGER AS duration_days,
           (sum(count(*)) OVER (PARTITION BY market ORDER BY days DESC))::BIGINT AS at_risk,
           count(*) FILTER (repeats) AS repeated, count(*) FILTER (NOT repeats) AS censored
    FROM accounts GROUP BY market, days
)
SELECT *, product(1 - repeated / at_risk) OVER (PARTITION BY market ORDER BY duration_days) AS survival
FROM durations
