WITH by_day AS (
    SELECT *, shipping.market AS area,
           count(DISTINCT account_id) OVER (PARTITION BY placed_ts::DATE, shipping.market) >= 5 AS in_day
    FROM checkouts
), by_week AS (
    SELECT *, in_day OR count(DISTINCT account_id)
                  OVER (PARTITION BY in_day, date_trunc('week', placed_ts), area) >= 5 AS in_week
    FROM by_day
), graded AS (
    SELECT *, CASE WHEN in_day THEN 'day' WHEN in_week THEN 'week'
                   WHEN count(DISTINCT account_id)
                       OVER (PARTITION BY in_week, date_trunc('month', placed_ts)) >= 5 THEN 'month'
              END AS grain
    FROM by_week
)
SELECT sha256('demo:checkout_id:' || checkout_id) AS order_token,
       sha256('demo:account_id:' || account_id) AS account_token,
       grain, date_trunc(grain, placed_ts)::DATE AS period_start,
       CASE WHEN grain <> 'month' THEN area END AS market,
       coalesce(list_sum([entry.quantity FOR entry IN basket IF entry.quantity > 0]), 0)::BIGINT AS units,
       was_returned
FROM graded WHERE grain IS NOT NULL
