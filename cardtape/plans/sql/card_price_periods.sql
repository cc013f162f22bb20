-- uses: observations
WITH placed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY p_oid ORDER BY dttm_price)
            - row_number() OVER (PARTITION BY p_oid, price ORDER BY dttm_price) AS run
    FROM observations
)
SELECT
    p_oid,
    min(dttm_price) AS valid_from,
    lead(min(dttm_price)) OVER (PARTITION BY p_oid ORDER BY min(dttm_price)) AS valid_to,
    price,
    count(*) AS observations
FROM placed
GROUP BY p_oid, price, run
