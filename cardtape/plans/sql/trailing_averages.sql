-- uses: price_index_regular
SELECT
    rating,
    row_number() OVER (ORDER BY rating)::INT AS row_no,
    avg(avg_price) FILTER (age <= INTERVAL 1 DAY) AS avg_price_last_day,
    avg(avg_price) FILTER (age <= INTERVAL 3 DAY) AS avg_price_last_3_days,
    avg(avg_price) FILTER (age <= INTERVAL 7 DAY) AS avg_price_last_week,
    avg(avg_price) FILTER (age > INTERVAL 7 DAY AND age <= INTERVAL 14 DAY)
        AS avg_price_previous_week
FROM (SELECT *, TIMESTAMP '2024-11-04 18:00:00' - rounded_date AS age FROM price_index_regular)
GROUP BY rating
