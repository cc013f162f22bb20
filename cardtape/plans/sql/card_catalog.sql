-- uses: last_prices
WITH known AS (
    SELECT p_oid FROM price_ticks
    UNION SELECT p_oid FROM card_types
    UNION SELECT p_oid FROM card_stats
)
SELECT
    p_oid, card_types.p_oid IS NOT NULL AS has_type, card_stats.p_oid IS NOT NULL AS has_stats,
    card_type, card_position, strong_foot, weak_foot, skills,
    (SELECT count(*) FROM price_ticks WHERE price_ticks.p_oid = known.p_oid) AS ticks,
    price AS last_price, dttm_price AS last_priced_at
FROM known
LEFT JOIN card_types USING (p_oid)
LEFT JOIN card_stats USING (p_oid)
LEFT JOIN last_prices USING (p_oid)
