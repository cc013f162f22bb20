-- uses: last_prices
WITH priced AS (
    SELECT
        p_oid, card_position,
        pace::BIGINT + shooting + passing + dribbling + defending + physicality AS stat_total,
        price
    FROM card_stats
    JOIN last_prices USING (p_oid)
    WHERE card_position IS NOT NULL AND stat_total IS NOT NULL
)
SELECT *
FROM priced AS card
WHERE NOT EXISTS (
    SELECT 1
    FROM priced AS rival
    WHERE rival.card_position = card.card_position
        AND rival.price <= card.price
        AND rival.stat_total >= card.stat_total
        AND (rival.price < card.price OR rival.stat_total > card.stat_total)
)
