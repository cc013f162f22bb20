-- uses: price_index_regular
WITH kept AS (
    SELECT rating, price, time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date
    FROM price_ticks
    WHERE price <> 0 AND minute(dttm_price) % 15 < 5 AND loaded_at < DATE '2024-11-01'
    QUALIFY row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price) <= 4
),
bases AS (
    SELECT rating, avg(price) AS base
    FROM kept
    WHERE rounded_date::DATE = DATE '2024-09-27'
    GROUP BY ALL
),
earlier AS (
    SELECT
        rounded_date, rating,
        avg(price) / nullif(any_value(base), 0) * 100 AS old_index, avg(price) AS old_avg_price
    FROM kept
    JOIN bases USING (rating)
    GROUP BY ALL
)
SELECT * FROM price_index_regular LEFT JOIN earlier USING (rounded_date, rating)
