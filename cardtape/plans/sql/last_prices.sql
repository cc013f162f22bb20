-- Each offered card's last price and highest rating.
SELECT p_oid, max(rating) OVER card AS rating, price, dttm_price
FROM price_ticks
WHERE price > 0
WINDOW card AS (PARTITION BY p_oid)
QUALIFY row_number() OVER (card ORDER BY dttm_price DESC, price) = 1
