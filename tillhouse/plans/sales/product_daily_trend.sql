WITH entries AS (
    SELECT placed_ts::DATE AS sale_date, unnest(basket, recursive := true) FROM checkouts
), sold AS (
    SELECT sku, sale_date, sum(quantity)::BIGINT AS sold_units
    FROM entries
    WHERE sku IS NOT NULL AND quantity > 0
    GROUP BY sku, sale_date
), calendar AS (
    SELECT
        sku,
        unnest(generate_series(
            min(sale_date), (SELECT max(placed_ts)::DATE FROM checkouts), INTERVAL 1 DAY
        ))::DATE AS sale_date
    FROM sold
    GROUP BY sku
), series AS (
    SELECT sku, sale_date, coalesce(sold_units, 0) AS units
    FROM calendar
    LEFT JOIN sold USING (sku, sale_date)
)
SELECT
    sku, sale_date, units,
    avg(units) OVER (by_date ROWS 6 PRECEDING) AS avg_7d,
    units - lag(units, 7) OVER by_date AS week_change
FROM series
WINDOW by_date AS (PARTITION BY sku ORDER BY sale_date)
