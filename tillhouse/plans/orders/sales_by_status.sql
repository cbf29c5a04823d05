SELECT
    l_returnflag,
    l_linestatus,
    count(*) AS line_count,
    sum(
        CASE WHEN abs(l_extendedprice) < 1e16 THEN l_extendedprice::VARCHAR::DECIMAL(38, 2) END
    ) AS gross_value
FROM lineitem
GROUP BY l_returnflag, l_linestatus
