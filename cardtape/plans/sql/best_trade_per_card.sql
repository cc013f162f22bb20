-- uses: observations
WITH sales AS (
    SELECT
        p_oid, dttm_price AS sold_at, price AS sell_price,
        min(price) OVER (PARTITION BY p_oid ORDER BY dttm_price) AS buy_price
    FROM observations
),
best AS (
    SELECT *, sell_price - buy_price AS gain
    FROM sales
    WHERE gain > 0
    QUALIFY row_number() OVER (PARTITION BY p_oid ORDER BY gain DESC, sold_at) = 1
)
SELECT p_oid, min(dttm_price) AS bought_at, buy_price, sold_at, sell_price, gain
FROM best
JOIN observations USING (p_oid)
WHERE price = buy_price
GROUP BY ALL
