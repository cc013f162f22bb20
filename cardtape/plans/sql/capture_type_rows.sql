-- uses: listed_cards
SELECT
    capture_id, card_no, name, rating,
    pace, shooting, passing, dribbling, defending, physicality, player_type
FROM listed_cards
WHERE dataset = 'types'
