-- uses: segment_rules, kept_ticks
WITH demand AS (
    SELECT
        scrape_timestamp::DATE AS demand_date, min_team_rating AS rating,
        count(DISTINCT sbc_link) AS links, count(*) AS squads,
        sum(coalesce(num_players, 11))::BIGINT AS cards_needed
    FROM segment_rules
    WHERE is_newest_of_day AND min_team_rating IS NOT NULL
    GROUP BY ALL
),
daily AS (
    SELECT price_date AS demand_date, rating, avg(price) AS avg_price
    FROM kept_ticks
    WHERE phase = 0
    GROUP BY ALL
)
SELECT * FROM demand LEFT JOIN daily USING (demand_date, rating)
