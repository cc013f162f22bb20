WITH weeks AS (
    SELECT
        rating, p_oid,
        sum(price) FILTER (is_recent)::DOUBLE AS recent_sum,
        count(*) FILTER (is_recent) AS recent_ticks,
        sum(price) FILTER (NOT is_recent)::DOUBLE AS earlier_sum,
        count(*) FILTER (NOT is_recent) AS earlier_ticks
    FROM (SELECT *, dttm_price >= TIMESTAMP '2024-10-28 18:00:00' AS is_recent FROM price_ticks)
    WHERE price > 0 AND dttm_price >= TIMESTAMP '2024-10-21 18:00:00'
    GROUP BY ALL
),
moves AS (
    SELECT *, (recent_sum * earlier_ticks) / (earlier_sum * recent_ticks) AS ratio FROM weeks
)
SELECT
    rating,
    if(ratio > 1, 'up', 'down') AS direction,
    row_number() OVER (
        PARTITION BY rating, ratio > 1 ORDER BY if(ratio > 1, -ratio, ratio), p_oid
    )::INT AS place,
    p_oid,
    recent_sum / recent_ticks AS last_week,
    earlier_sum / earlier_ticks AS previous_week,
    ratio
FROM moves
WHERE ratio <> 1
QUALIFY place <= 10
