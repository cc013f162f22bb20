WITH cards AS (
    SELECT
        p_oid,
        arg_max(card_name, (dttm_price, card_name)) AS card_name,
        arg_max(rating, (dttm_price, rating)) AS rating,
        arg_max(pace, (dttm_price, pace)) AS pace,
        arg_max(shooting, (dttm_price, shooting)) AS shooting,
        arg_max(passing, (dttm_price, passing)) AS passing,
        arg_max(dribbling, (dttm_price, dribbling)) AS dribbling,
        arg_max(defending, (dttm_price, defending)) AS defending,
        arg_max(physicality, (dttm_price, physicality)) AS physicality,
        if(min(loaded_at) < DATE '2024-09-28', 1, 2) AS load_no,
        count(*) AS ticks,
        sum(price) AS price_sum
    FROM price_ticks
    GROUP BY p_oid
)
SELECT
    cards.* EXCLUDE (load_no, ticks, price_sum),
    row_number() OVER (ORDER BY load_no, cards.p_oid) AS card_id,
    load_no, card_type, card_position, ticks, price_sum
FROM cards
LEFT JOIN card_types USING (p_oid)
LEFT JOIN card_stats USING (p_oid)
