-- uses: segment_rules, regular_buckets
SELECT
    sbc_link, scrape_timestamp, count(*) AS rated_squads, count(avg_price) AS priced_squads,
    sum(coalesce(num_players, 11) * avg_price) AS fodder_cost
FROM (SELECT * FROM segment_rules WHERE is_newest AND min_team_rating IS NOT NULL)
ASOF LEFT JOIN regular_buckets ON rating = min_team_rating AND rounded_date <= scrape_timestamp
GROUP BY ALL
