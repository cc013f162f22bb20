-- uses: kept_ticks
SELECT
    price_date, rating, p_oid,
    count(*) AS kept_ticks,
    count(*) FILTER (price_rank = 1) AS times_cheapest,
    avg(price) AS avg_price,
    count(*) / sum(count(*)) OVER (PARTITION BY price_date, rating) AS weight
FROM kept_ticks
WHERE phase = 0
GROUP BY price_date, rating, p_oid
