-- uses: last_prices, card_versions
WITH listed AS (
    SELECT 'all' AS listing, rating, p_oid, price FROM last_prices WHERE rating BETWEEN 83 AND 91
    UNION ALL
    SELECT 'special', rating, p_oid, price
    FROM last_prices
    JOIN card_versions USING (p_oid)
    WHERE rating BETWEEN 79 AND 88 AND version = 'form star'
)
SELECT
    listing, rating,
    ((row_number() OVER cheapest - 1) // 30 + 1)::INT AS page_no,
    ((row_number() OVER cheapest - 1) % 30 + 1)::INT AS line_no,
    p_oid, price
FROM listed
WINDOW cheapest AS (PARTITION BY listing, rating ORDER BY price, p_oid)
