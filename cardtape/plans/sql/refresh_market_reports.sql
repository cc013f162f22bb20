-- uses: load_price_ticks
WITH history AS (
    SELECT rating, dttm_price, price FROM price_ticks
    UNION ALL
    SELECT rating, dttm_price, price FROM load_price_ticks
),
kept AS (
    SELECT rating, price, time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date
    FROM history
    WHERE price <> 0 AND minute(dttm_price) % 15 < 5
    QUALIFY row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price) <= 4
),
bases AS (
    SELECT rating, avg(price) AS base
    FROM kept
    WHERE rounded_date::DATE = DATE '2024-09-27'
    GROUP BY ALL
),
series AS (
    SELECT
        rounded_date, rating,
        avg(price) / nullif(any_value(base), 0) * 100 AS index, avg(price) AS avg_price,
        TIMESTAMP '2024-11-04 18:00:00' - rounded_date AS age
    FROM kept
    JOIN bases USING (rating)
    WHERE rounded_date >= DATE '2024-10-21'
    GROUP BY ALL
)
SELECT
    * EXCLUDE (age),
    avg(avg_price) FILTER (age <= INTERVAL 1 DAY) OVER line AS avg_price_last_day,
    avg(avg_price) FILTER (age <= INTERVAL 3 DAY) OVER line AS avg_price_last_3_days,
    avg(avg_price) FILTER (age <= INTERVAL 7 DAY) OVER line AS avg_price_last_week,
    avg(avg_price) FILTER (age > INTERVAL 7 DAY AND age <= INTERVAL 14 DAY) OVER line
        AS avg_price_previous_week
FROM series
WINDOW line AS (PARTITION BY rating)
