WITH lines AS (
    SELECT *, l_shipdate::DATE - o_orderdate::DATE AS lead_days,
           CASE WHEN l_extendedprice > 0 AND l_extendedprice < 1e16
                THEN l_extendedprice::VARCHAR::DECIMAL(18, 2) END AS price
    FROM lineitem LEFT JOIN orders ON l_orderkey = o_orderkey
), cards AS (
    SELECT s_suppkey, count(l_orderkey) AS line_count,
           count(*) FILTER (l_returnflag = 'R') AS returned_count,
           count(DISTINCT o_custkey) AS customer_count,
           coalesce(sum(price), 0)::DECIMAL(38, 2) AS revenue,
           avg(lead_days) FILTER (lead_days >= 0) AS mean_lead_days
    FROM supplier LEFT JOIN lines ON l_suppkey = s_suppkey GROUP BY s_suppkey
), ranked AS (
    SELECT *, sum(revenue) OVER () AS total,
           sum(revenue) OVER () - sum(revenue) OVER (ORDER BY revenue) AS ahead
    FROM cards
)
SELECT * EXCLUDE (total, ahead),
       CASE WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END
           AS revenue_class
FROM ranked
