WITH entries AS (
    SELECT checkout_id, account_id, placed_ts, unnest(basket, recursive := true) FROM checkouts
)
SELECT
    promo_id,
    promotions.sku,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    count(DISTINCT checkout_id) AS checkout_count,
    count(DISTINCT account_id) AS account_count
FROM promotions
LEFT JOIN entries
    ON entries.sku = promotions.sku
    AND quantity > 0
    AND placed_ts >= starts_ts
    AND placed_ts < coalesce(ends_ts, 'infinity')
GROUP BY promo_id, promotions.sku
