-- uses: upsert_card_types
SELECT * FROM upsert_card_types
