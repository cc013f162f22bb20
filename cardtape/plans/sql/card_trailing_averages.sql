WITH buckets AS (
    SELECT
        p_oid,
        TIMESTAMP '2024-11-04 18:00:00' - time_bucket(INTERVAL 5 MINUTE, dttm_price) AS age,
        avg(price) AS mean
    FROM price_ticks
    WHERE price > 0
    GROUP BY ALL
)
SELECT
    p_oid,
    avg(mean) FILTER (age <= INTERVAL 1 DAY) AS avg_price_last_day,
    avg(mean) FILTER (age <= INTERVAL 3 DAY) AS avg_price_last_3_days,
    avg(mean) FILTER (age <= INTERVAL 7 DAY) AS avg_price_last_week,
    avg(mean) FILTER (age > INTERVAL 7 DAY AND age <= INTERVAL 14 DAY) AS avg_price_previous_week
FROM buckets
GROUP BY ALL
