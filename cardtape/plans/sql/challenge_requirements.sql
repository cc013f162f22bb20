-- uses: segment_rules
SELECT
    sbc_link, segment_name, reward, min_team_rating, min_chemistry, num_players,
    specific_requirements
FROM segment_rules
WHERE is_newest AND segment_name IS DISTINCT FROM 'SBC Information'
