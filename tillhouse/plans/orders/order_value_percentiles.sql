SELECT
    c_mktsegment,
    year(o_orderdate)::INTEGER AS order_year,
    count(*) AS order_count,
    quantile_cont(o_totalprice, 0.5) AS p50,
    quantile_cont(o_totalprice, 0.9) AS p90,
    quantile_cont(o_totalprice, 0.99) AS p99
FROM orders
LEFT JOIN customer ON o_custkey = c_custkey
WHERE isfinite(o_totalprice)
GROUP BY c_mktsegment, order_year
