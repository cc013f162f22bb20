-- uses: card_versions
WITH kept AS (
    SELECT *
    FROM (
        SELECT coalesce(version, 'unknown') AS card_type, rating, dttm_price, price
        FROM price_ticks
        LEFT JOIN card_versions USING (p_oid)
        WHERE price <> 0
    )
    QUALIFY row_number() OVER (PARTITION BY card_type, rating, dttm_price ORDER BY price) <= 4
),
bases AS (
    SELECT card_type, rating, avg(price) AS base
    FROM kept
    WHERE dttm_price::DATE = DATE '2024-09-27'
    GROUP BY ALL
)
SELECT
    card_type, time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date, rating,
    avg(price) / nullif(any_value(base), 0) * 100 AS index, avg(price) AS avg_price
FROM kept
JOIN bases USING (card_type, rating)
GROUP BY ALL
