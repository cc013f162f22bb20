-- uses: observations
WITH judged AS (
    SELECT
        *,
        price * 10 * count(*) OVER week < 9 * sum(price) OVER week AS is_dip,
        price * count(*) OVER week >= sum(price) OVER week AS has_recovered
    FROM observations
    WINDOW week AS (
        PARTITION BY p_oid ORDER BY dttm_price
        RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
    )
)
SELECT
    dip.p_oid, dip.dttm_price AS bought_at, dip.price AS buy_price,
    sale.dttm_price AS sold_at, sale.price AS sell_price, sale.price - dip.price AS gain
FROM (FROM judged WHERE is_dip) AS dip
ASOF LEFT JOIN (FROM judged WHERE has_recovered) AS sale
    ON sale.p_oid = dip.p_oid AND dip.dttm_price < sale.dttm_price
QUALIFY row_number() OVER (PARTITION BY dip.p_oid, sold_at ORDER BY bought_at) = 1
