WITH entries AS (
    SELECT *, unnest(basket) AS entry, generate_subscripts(basket, 1)::INTEGER AS entry_number
    FROM checkouts
)
SELECT
    checkout_id,
    entry_number,
    placed_ts::DATE AS order_date,
    upper(trim(currency, ' ')) AS currency,
    shipping.market AS market,
    entry.sku AS sku,
    entry.quantity AS quantity,
    (entry.quantity * entry.unit_price::DECIMAL(25, 2))::DECIMAL(38, 2) AS line_value,
    brand,
    category_id,
    CASE
        WHEN entry.sku IS NULL OR entry.quantity IS NULL OR entry.unit_price IS NULL
            THEN 'incomplete'
        WHEN products.sku IS NULL THEN 'unknown_sku'
        ELSE 'ok'
    END AS status
FROM entries
LEFT JOIN products ON products.sku = entry.sku
