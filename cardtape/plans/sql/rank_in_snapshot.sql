SELECT
    p_oid, rating, price, dttm_price,
    time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date,
    row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price, p_oid)::INT AS price_rank
FROM price_ticks
WHERE price <> 0 AND minute(dttm_price) % 15 < 5
