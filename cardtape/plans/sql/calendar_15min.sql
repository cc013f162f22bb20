-- uses: calendar_daily
WITH slots AS (
    SELECT *, unnest(range(date, date + 1, INTERVAL 15 MINUTE)) AS slot FROM calendar_daily
)
SELECT
    slot AS timestamp, day_of_week, week_of_year, is_weekend,
    count(rating) AS ticks, count(DISTINCT rating) AS ratings
FROM slots
LEFT JOIN price_ticks ON time_bucket(INTERVAL 15 MINUTE, dttm_price) = slot
GROUP BY ALL
