-- uses: kept_ticks
SELECT
    if(phase = 0, 'regular', 'special') AS phase, rating,
    sum(price)::DOUBLE / count(*) AS base_price, count(*) AS ticks
FROM kept_ticks
WHERE price_date = DATE '2024-09-27' AND kept_ticks.phase < 2
GROUP BY ALL
