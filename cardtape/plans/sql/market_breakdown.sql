-- uses: last_prices, card_versions
WITH priced AS (
    SELECT
        last_prices.rating, price,
        coalesce(version, 'unknown') AS card_type,
        coalesce(nullif(card_position, ''), 'unknown') AS card_position
    FROM last_prices
    LEFT JOIN card_versions USING (p_oid)
    LEFT JOIN card_stats USING (p_oid)
)
SELECT
    rating, card_type, card_position,
    count(*) AS cards, min(price) AS min_price, max(price) AS max_price, avg(price) AS avg_price
FROM priced
GROUP BY CUBE (rating, card_type, card_position)
HAVING count(*) > 0
