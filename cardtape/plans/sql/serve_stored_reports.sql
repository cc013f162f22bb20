-- uses: price_index_regular, trailing_averages
WITH runs AS (
    SELECT
        rating, avg_price_last_week,
        unnest(['2024-11-04 23:30', '2024-11-05 00:15', '2024-11-05 00:30']::TIMESTAMP[]) AS run_at,
        unnest(['2024-11-04 23:30', '2024-11-04 23:30', '2024-11-05 00:30']::TIMESTAMP[])
            AS published_at
    FROM trailing_averages
)
SELECT
    run_at, runs.rating, published_at,
    count(rounded_date) AS points, min(rounded_date) AS first_point_at,
    arg_max_null(index, rounded_date) AS latest_index, avg_price_last_week
FROM runs
LEFT JOIN price_index_regular AS series
    ON series.rating = runs.rating AND rounded_date >= published_at::DATE - 14
GROUP BY ALL
