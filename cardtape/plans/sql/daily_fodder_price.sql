-- uses: kept_ticks
SELECT
    price_date, avg(price) AS average_fodder_price,
    count(*) AS ticks, count(DISTINCT rating)::INT AS ratings
FROM kept_ticks
WHERE phase = 0 AND rating BETWEEN 83 AND 91
GROUP BY ALL
