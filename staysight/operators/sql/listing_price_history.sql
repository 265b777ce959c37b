WITH daily AS (
    SELECT listing_id, exported_on, max(price_per_night) AS price FROM listing_prices
    WHERE listing_id IS NOT NULL AND exported_on IS NOT NULL AND price_per_night IS NOT NULL GROUP BY ALL
),
marked AS (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY exported_on) AS before FROM daily),
history AS (
    SELECT listing_id, exported_on AS valid_from,
           CAST(lead(exported_on) OVER (PARTITION BY listing_id ORDER BY exported_on) - 1 AS DATE) AS valid_to,
           price AS price_per_night, before AS previous_price
    FROM marked WHERE before IS DISTINCT FROM price
)
SELECT *, 100 * CAST(price_per_night - previous_price AS DOUBLE) / nullif(CAST(previous_price AS DOUBLE), 0) AS change_pct
FROM history
