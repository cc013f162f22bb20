-- The four cheapest priced ticks of every snapshot, in all capture minutes.
SELECT
    p_oid, rating, price, dttm_price,
    dttm_price::DATE AS price_date,
    time_bucket(INTERVAL 5 MINUTE, dttm_price) AS rounded_date,
    minute(dttm_price) % 15 // 5 AS phase,
    row_number() OVER (PARTITION BY rating, dttm_price ORDER BY price, p_oid)::INT AS price_rank
FROM price_ticks
WHERE price <> 0
QUALIFY price_rank <= 4
