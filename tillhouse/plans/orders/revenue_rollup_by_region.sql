SELECT
    grouping(r_name, n_name)::INTEGER AS grouping_level,
    r_name,
    n_name,
    count(*) AS order_count,
    sum(
        CASE WHEN abs(o_totalprice) < 1e16 THEN o_totalprice::VARCHAR::DECIMAL(38, 2) END
    ) AS revenue
FROM orders
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ROLLUP (r_name, n_name)
HAVING count(*) > 0
