-- uses: kept_ticks
SELECT
    kept_ticks.rating, dttm_price, price_rank, p_oid, price, card_type,
    card_types.p_oid IS NOT NULL AS has_type
FROM kept_ticks
LEFT JOIN card_types USING (p_oid)
WHERE phase = 0
