-- uses: kept_ticks
WITH daily AS (
    SELECT rating, price_date, avg(price) AS mean
    FROM kept_ticks
    WHERE phase = 0
    GROUP BY ALL
    HAVING mean > 0
),
changes AS (
    SELECT today.rating, today.price_date, today.mean / eve.mean AS change
    FROM daily AS today
    JOIN daily AS eve ON eve.rating = today.rating AND eve.price_date = today.price_date - 1
)
SELECT
    a.rating AS rating_a, b.rating AS rating_b, count(*)::INT AS shared_days,
    CASE
        WHEN count(DISTINCT a.change) > 1 AND count(DISTINCT b.change) > 1
        THEN corr(a.change, b.change)
    END AS correlation
FROM changes AS a
JOIN changes AS b ON a.price_date = b.price_date AND a.rating < b.rating
GROUP BY ALL
HAVING count(*) >= 3
