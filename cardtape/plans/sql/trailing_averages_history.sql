-- uses: regular_buckets
SELECT
    rating, rounded_date, avg_price,
    avg(avg_price) OVER (series RANGE INTERVAL 1 DAY PRECEDING) AS avg_price_last_day,
    avg(avg_price) OVER (series RANGE INTERVAL 3 DAY PRECEDING) AS avg_price_last_3_days,
    avg(avg_price) OVER (series RANGE INTERVAL 7 DAY PRECEDING) AS avg_price_last_week,
    avg(avg_price) OVER (
        series RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL '7 days 1 second' PRECEDING
    ) AS avg_price_previous_week
FROM regular_buckets
WINDOW series AS (PARTITION BY rating ORDER BY rounded_date)
