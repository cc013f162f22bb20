SELECT
    if(price_date < DATE '2024-10-05' AND price_date <> DATE '2024-09-27', 'archive', 'live')
        AS store_name,
    price_date, rating,
    count(*) AS ticks, count(DISTINCT p_oid) AS cards, sum(price)::DECIMAL(28, 2) AS price_sum
FROM (SELECT *, dttm_price::DATE AS price_date FROM price_ticks)
GROUP BY ALL
