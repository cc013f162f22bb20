WITH gaps AS (
    SELECT
        *, dttm_price - lag(dttm_price) OVER (PARTITION BY p_oid ORDER BY dttm_price) AS silence
    FROM price_ticks
    WHERE price > 0
),
placed AS (
    SELECT
        *,
        count(*) FILTER (silence > INTERVAL 6 HOUR) OVER (PARTITION BY p_oid ORDER BY dttm_price)
            AS spell
    FROM gaps
)
SELECT
    p_oid, min(dttm_price) AS first_seen, max(dttm_price) AS last_seen,
    count(*) AS ticks, min(price) AS low_price
FROM placed
GROUP BY p_oid, spell
