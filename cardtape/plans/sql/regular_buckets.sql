-- The mean kept price of every regular bucket.
-- uses: kept_ticks
SELECT
    rounded_date, rating,
    sum(price)::DOUBLE / count(*) AS avg_price, sum(price) AS price_sum, count(*) AS ticks
FROM kept_ticks
WHERE phase = 0
GROUP BY ALL
