WITH lows AS (
    SELECT p_oid, dttm_price::DATE AS price_date, min(price) AS low_price
    FROM price_ticks
    WHERE price > 0
    GROUP BY ALL
)
SELECT today.*, eve.low_price AS previous_low
FROM lows AS today
JOIN lows AS eve ON eve.p_oid = today.p_oid AND eve.price_date = today.price_date - 1
WHERE today.low_price <= eve.low_price::DECIMAL(28, 2) * 0.8
