-- uses: regular_buckets
SELECT DISTINCT
    p_oid, offer.rating, dttm_price, price,
    rounded_date AS reference_date, avg_price AS reference_price
FROM price_ticks AS offer
ASOF JOIN regular_buckets AS known
    ON known.rating = offer.rating AND rounded_date <= dttm_price - INTERVAL 5 MINUTE
WHERE price > 0
    AND rounded_date >= dttm_price - INTERVAL 24 HOUR
    AND price::DECIMAL(28, 2) * ticks * 4 < price_sum * 3
