WITH calendar AS (
    SELECT unnest(generate_series(
        least(DATE '2024-01-01', min(dttm_price)::DATE),
        greatest(DATE '2030-12-31', max(dttm_price)::DATE),
        INTERVAL 1 DAY
    ))::DATE AS date
    FROM price_ticks
)
SELECT
    date,
    rpad(dayname(date), 9, ' ') AS day_of_week,
    week(date)::INT AS week_of_year,
    dayofyear(date)::INT AS day_of_year,
    isodow(date) >= 6 AS is_weekend,
    count(rating) AS ticks,
    count(DISTINCT rating) AS ratings
FROM calendar
LEFT JOIN price_ticks ON dttm_price::DATE = date
GROUP BY ALL
