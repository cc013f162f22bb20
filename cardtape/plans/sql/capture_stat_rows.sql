-- uses: listed_cards
SELECT
    capture_id, card_no, name, strong_foot, weak_foot, skills, position,
    pace, shooting, passing, dribbling, defending, physicality, rating
FROM listed_cards
WHERE dataset = 'stats'
