SELECT
    p_oid, dttm_price::DATE AS price_date,
    first(price ORDER BY dttm_price, price) AS open_price,
    first(price ORDER BY dttm_price DESC, price) AS close_price,
    min(price) AS low_price, max(price) AS high_price, avg(price) AS avg_price, count(*) AS ticks
FROM price_ticks
WHERE price > 0
GROUP BY ALL
