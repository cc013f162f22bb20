-- uses: merged_challenges
SELECT
    * EXCLUDE (times),
    coalesce(times.created, times.first_landed) AS dttm_created,
    greatest(times.updated, times.last_landed) AS dttm_updated
FROM merged_challenges
