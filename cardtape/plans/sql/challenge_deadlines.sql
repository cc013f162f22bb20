WITH texts AS (
    SELECT *, lower(regexp_replace(expires_in, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g')) AS span
    FROM challenges
)
SELECT
    sbc_name, rating, category,
    CASE
        WHEN span = 'expired' THEN dttm_scraped
        WHEN regexp_full_match(span, '\d{1,4} (minute|hour|day|week|month)s?')
        THEN dttm_scraped + to_seconds(epoch(try_cast(span AS INTERVAL)))
    END AS expires_at,
    CASE
        WHEN expires_at IS NULL THEN 'no_deadline'
        WHEN expires_at > TIMESTAMP '2024-11-04 18:00:00' THEN 'open'
        ELSE 'ended'
    END AS status
FROM texts
