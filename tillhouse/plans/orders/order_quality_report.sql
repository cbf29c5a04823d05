WITH order_checks AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (c_custkey IS NULL) AS order_unknown_customer,
        count(*) FILTER (
            o_totalprice IS NULL OR NOT isfinite(o_totalprice) OR o_totalprice < 0
        ) AS order_bad_price
    FROM orders
    LEFT JOIN customer ON o_custkey = c_custkey
), line_checks AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (o_orderkey IS NULL) AS line_unknown_order,
        count(*) FILTER (p_partkey IS NULL) AS line_unknown_part,
        count(*) FILTER (s_suppkey IS NULL) AS line_unknown_supplier,
        count(*) FILTER (sharing > 1) AS line_repeated_key,
        count(*) FILTER (l_shipdate < o_orderdate) AS line_ships_early
    FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS sharing FROM lineitem)
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN supplier ON l_suppkey = s_suppkey
)
SELECT rule_name, checked_rows, failed_rows
FROM order_checks UNPIVOT (failed_rows FOR rule_name IN (COLUMNS('^order_')))
UNION ALL
SELECT rule_name, checked_rows, failed_rows
FROM line_checks UNPIVOT (failed_rows FOR rule_name IN (COLUMNS('^line_')))
