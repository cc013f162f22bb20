-- uses: kept_ticks, index_base_prices
SELECT
    rounded_date, rating, avg(price) / nullif(base_price, 0) * 100 AS index, avg(price) AS avg_price
FROM kept_ticks
JOIN index_base_prices USING (rating)
WHERE kept_ticks.phase = 1 AND index_base_prices.phase = 'special'
GROUP BY rounded_date, rating, base_price
