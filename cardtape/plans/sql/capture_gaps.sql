WITH covered AS (
    SELECT DISTINCT
        if(minute(dttm_price) % 15 < 5, 'regular', 'special') AS phase, rating,
        time_bucket(INTERVAL 15 MINUTE, dttm_price) AS slot
    FROM price_ticks
    WHERE minute(dttm_price) % 15 < 10
)
SELECT
    phase, rating,
    slot + INTERVAL 15 MINUTE AS gap_start,
    lead(slot) OVER (PARTITION BY phase, rating ORDER BY slot) AS gap_end,
    date_diff('minute', gap_start, gap_end) // 15 AS missed_slots
FROM covered
QUALIFY missed_slots > 0
