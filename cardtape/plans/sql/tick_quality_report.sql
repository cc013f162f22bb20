SELECT
    dttm_price::DATE AS price_date, rating,
    count(*) AS ticks,
    count(*) FILTER (price IS NULL) AS null_prices,
    count(*) FILTER (price = 0) AS zero_prices,
    count(*) FILTER (price < 0) AS negative_prices,
    count(*) FILTER (minute(dttm_price) % 15 >= 10) AS off_phase,
    count(*) FILTER (loaded_at > dttm_price + INTERVAL 24 HOUR) AS late_ticks,
    count(*) FILTER (p_oid NOT IN (SELECT p_oid FROM card_types)) AS untyped_ticks,
    count(*) - count(DISTINCT (p_oid, dttm_price, price)) AS repeats
FROM price_ticks
GROUP BY price_date, rating
