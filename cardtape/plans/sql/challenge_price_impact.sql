-- uses: segment_rules, regular_buckets
WITH demands AS (
    SELECT DISTINCT sbc_link, min_team_rating AS rating, scrape_timestamp AS first_seen_at
    FROM (
        FROM segment_rules
        QUALIFY scrape_timestamp = min(scrape_timestamp) OVER (PARTITION BY sbc_link)
    )
    WHERE rating IS NOT NULL AND segment_name IS DISTINCT FROM 'SBC Information'
),
moves AS (
    SELECT
        sbc_link, rating,
        avg(avg_price) FILTER (rounded_date < first_seen_at) AS price_before,
        avg(avg_price) FILTER (rounded_date >= first_seen_at) AS price_after,
        price_after / nullif(price_before, 0) AS price_ratio
    FROM (SELECT DISTINCT sbc_link, first_seen_at FROM demands)
    JOIN regular_buckets
        ON rounded_date >= first_seen_at - INTERVAL 24 HOUR
        AND rounded_date < first_seen_at + INTERVAL 24 HOUR
    GROUP BY sbc_link, rating
),
others AS (
    SELECT sbc_link, avg(price_ratio) AS other_ratio
    FROM moves
    ANTI JOIN demands USING (sbc_link, rating)
    GROUP BY sbc_link
)
SELECT * FROM demands LEFT JOIN moves USING (sbc_link, rating) LEFT JOIN others USING (sbc_link)
