SELECT
    price_ticks.rating, card_type,
    count(*) AS ticks, count(DISTINCT p_oid) AS cards,
    min(price) AS min_price, avg(price) AS avg_price
FROM price_ticks
LEFT JOIN card_types USING (p_oid)
WHERE price <> 0 AND dttm_price >= DATE '2024-10-21' AND price_ticks.rating BETWEEN 83 AND 91
GROUP BY ALL
