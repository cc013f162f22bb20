-- uses: stream_pages_to_ticks
WITH kept AS (
    SELECT rating, price, time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date
    FROM stream_pages_to_ticks
    WHERE price <> 0 AND minute(dttm_price) % 15 < 5
    QUALIFY row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price) <= 4
),
bases AS (
    SELECT rating, avg(price) AS base
    FROM kept
    WHERE rounded_date::DATE = DATE '2024-09-27'
    GROUP BY ALL
)
SELECT
    rounded_date, rating,
    avg(price) / nullif(any_value(base), 0) * 100 AS index, avg(price) AS avg_price
FROM kept
JOIN bases USING (rating)
GROUP BY ALL
