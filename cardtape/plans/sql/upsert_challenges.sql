-- uses: merged_challenges
SELECT
    * EXCLUDE (times),
    coalesce(times.created, TIMESTAMP '2024-11-04 18:00:00') AS dttm_created,
    if(times.last_landed IS NULL, times.updated, TIMESTAMP '2024-11-04 18:00:00') AS dttm_updated
FROM merged_challenges
