SELECT p_oid, dttm_price, price, median_price, if(price > median_price, 'high', 'low') AS side
FROM (
    SELECT *, median(price::DOUBLE) OVER (PARTITION BY p_oid) AS median_price
    FROM price_ticks
    WHERE price > 0
)
WHERE price > 2 * median_price OR price < median_price / 2
