-- uses: regular_buckets
SELECT
    rating,
    rpad(dayname(rounded_date), 9, ' ') AS day_of_week,
    hour(rounded_date)::INT AS hour_of_day,
    count(*) AS buckets,
    avg(avg_price) AS mean_price,
    avg(avg_price) / nullif(any_value(overall), 0) AS relative_price
FROM (SELECT *, avg(avg_price) OVER (PARTITION BY rating) AS overall FROM regular_buckets)
GROUP BY ALL
