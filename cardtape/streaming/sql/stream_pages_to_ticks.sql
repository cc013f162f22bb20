-- uses: capture_price_rows
WITH typed AS (
    SELECT
        capture_id, card_no, name AS card_name, try_cast(rating AS INT) AS rating,
        try_cast(replace(replace(upper(price), 'K', 'e3'), 'M', 'e6') AS DECIMAL(18, 2)) AS price,
        try_cast(COLUMNS('pace|shooting|passing|dribbling|defending|physicality') AS INT),
        dttm_price
    FROM capture_price_rows
    WHERE capture_id NOT IN (
        SELECT capture_id
        FROM capture_price_rows
        WHERE regexp_matches(
            concat_ws(
                ' ', price, rating, pace, shooting, passing, dribbling, defending, physicality
            ),
            '(^| )\d{10}'
        )
    )
)
SELECT
    capture_id, card_no,
    concat_ws('-', card_name, pace, shooting, passing, dribbling, defending, physicality, rating)
        AS p_oid,
    * EXCLUDE (capture_id, card_no)
FROM typed
