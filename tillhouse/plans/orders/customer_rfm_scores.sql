WITH used AS (
    SELECT
        o_custkey,
        o_orderdate::DATE AS order_date,
        CASE WHEN abs(o_totalprice) < 1e16 THEN o_totalprice::VARCHAR::DECIMAL(38, 2) END AS price
    FROM orders
    WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), customers AS (
    SELECT
        o_custkey,
        ((SELECT max(order_date) FROM used) - max(order_date))::INTEGER AS recency_days,
        count(*) AS order_count,
        coalesce(sum(price), 0) AS spend,
        count(*) OVER () AS n
    FROM used
    GROUP BY o_custkey
)
SELECT
    o_custkey, recency_days, order_count, spend,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INTEGER AS spend_score
FROM customers
