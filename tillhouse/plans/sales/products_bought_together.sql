WITH entries AS (
    SELECT checkout_id, unnest(basket, recursive := true) FROM checkouts
), members AS (
    SELECT checkout_id, sku, count(*) OVER (PARTITION BY sku) AS baskets
    FROM (SELECT DISTINCT checkout_id, sku FROM entries WHERE sku IS NOT NULL AND quantity > 0)
)
SELECT
    a.sku AS sku_a,
    b.sku AS sku_b,
    count(*) AS pair_count,
    a.baskets AS count_a,
    b.baskets AS count_b,
    count(*) * (SELECT count(DISTINCT checkout_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members AS a
JOIN members AS b ON a.checkout_id = b.checkout_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.baskets, b.baskets
HAVING count(*) >= 3
