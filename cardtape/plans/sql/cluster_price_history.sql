SELECT
    dttm_price::DATE AS price_date, rating,
    count(*) AS ticks, count(DISTINCT p_oid) AS cards, sum(price) AS price_sum,
    max(dttm_price) AS last_seen_at
FROM price_ticks
GROUP BY ALL
