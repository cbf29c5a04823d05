WITH RECURSIVE entries AS (
    SELECT unnest(basket, recursive := true) FROM checkouts
), own AS (
    SELECT category_id, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
    FROM categories
    LEFT JOIN products USING (category_id)
    LEFT JOIN entries USING (sku)
    GROUP BY category_id
), subtrees AS (
    SELECT category_id AS top, category_id AS member FROM categories
    UNION
    SELECT top, category_id FROM subtrees JOIN categories ON parent_id = member
)
SELECT
    top AS category_id,
    max(units) FILTER (member = top) AS own_units,
    count(*) AS subtree_size,
    sum(units)::BIGINT AS subtree_units
FROM subtrees
JOIN own ON own.category_id = member
GROUP BY top
