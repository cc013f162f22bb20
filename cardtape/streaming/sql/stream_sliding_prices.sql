SELECT
    rating, time_bucket(INTERVAL 15 MINUTE, dttm_price) - to_minutes(shift) AS window_start,
    count(*) AS ticks, min(price) AS low_price, max(price) AS high_price, avg(price) AS avg_price
FROM (SELECT *, unnest([0, 15, 30, 45]) AS shift FROM price_ticks WHERE price > 0)
GROUP BY ALL
