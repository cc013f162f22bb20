-- uses: listing_field_arrays
WITH wanted AS (
    SELECT
        capture_id,
        [name, rating, pace, shooting, passing, dribbling, defending, physicality] AS shared,
        unnest(['prices', 'types', 'stats']) AS dataset,
        unnest([[price], [player_type], [strong_foot, weak_foot, skills, position]]) AS own
    FROM listing_pages
    LEFT JOIN listing_field_arrays USING (capture_id)
),
measured AS (
    SELECT
        capture_id, dataset,
        list_min([len(field) FOR field IN shared || own])::INT AS shortest,
        list_max([len(field) FOR field IN shared || own])::INT AS longest
    FROM wanted
)
SELECT
    capture_id, dataset,
    CASE
        WHEN longest IS NULL THEN 'failed'
        WHEN shortest = longest THEN 'accepted'
        ELSE 'misaligned'
    END AS status,
    shortest, longest
FROM measured
