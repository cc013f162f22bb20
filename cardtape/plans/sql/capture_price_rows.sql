-- uses: listed_cards
SELECT
    capture_id, card_no, name, rating, price,
    pace, shooting, passing, dribbling, defending, physicality, dttm_price
FROM listed_cards
WHERE dataset = 'prices'
