-- uses: observations
SELECT
    p_oid, price AS last_price, dttm_price AS last_priced_at,
    lead(price) OVER newest AS previous_price, lead(dttm_price) OVER newest AS previous_priced_at
FROM observations
WINDOW newest AS (PARTITION BY p_oid ORDER BY dttm_price DESC)
QUALIFY row_number() OVER newest = 1
