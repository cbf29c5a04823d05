WITH earlier AS (
    SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1996 AND o_custkey IS NOT NULL
), later AS (
    SELECT o_custkey FROM orders WHERE year(o_orderdate) = 1997 AND o_custkey IS NOT NULL
)
SELECT o_custkey, 'kept' AS movement FROM (FROM earlier INTERSECT FROM later)
UNION ALL
SELECT o_custkey, 'lost' FROM (FROM earlier EXCEPT FROM later)
UNION ALL
SELECT o_custkey, 'gained' FROM (FROM later EXCEPT FROM earlier)
