SELECT
    unnest(['parquet', 'csv', 'json']) AS file_format,
    year(o_orderdate)::INTEGER AS order_year,
    o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders
