WITH variants AS (
    SELECT
        rating, dttm_price, price,
        unnest(['cheapest', 'five_cheapest', 'hourly_all', 'rebased']) AS variant
    FROM price_ticks
    WHERE price <> 0
),
kept AS (
    SELECT
        *, time_bucket(to_minutes(if(variant = 'hourly_all', 60, 5)), dttm_price) AS rounded_date
    FROM variants
    WHERE variant = 'hourly_all' OR minute(dttm_price) % 15 < 5
    QUALIFY row_number() OVER (PARTITION BY variant, rating, dttm_price ORDER BY price)
        <= CASE variant WHEN 'cheapest' THEN 1 WHEN 'five_cheapest' THEN 5 ELSE 4 END
),
bases AS (
    SELECT variant, rating, avg(price) AS base
    FROM kept
    WHERE dttm_price::DATE = if(variant = 'rebased', DATE '2024-10-21', DATE '2024-09-27')
    GROUP BY ALL
)
SELECT
    variant, rounded_date, rating,
    avg(price) / nullif(any_value(base), 0) * 100 AS index, avg(price) AS avg_price
FROM kept
JOIN bases USING (variant, rating)
GROUP BY ALL
