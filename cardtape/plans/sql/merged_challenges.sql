-- The last state of every challenge, with its stored audit times and those of its files.
-- uses: landed_records
WITH states AS (
    SELECT '' AS file_name, 0 AS record_no, NULL::TIMESTAMP AS landed_at, * FROM challenges
    UNION ALL
    SELECT
        file_name, record_no, landed_at, f[1], f[2], f[3], f[4]::INT, f[5],
        nullif(f[6], 'N/A'), nullif(f[7], 'N/A'), f[8]::TIMESTAMP, f[9], NULL, NULL
    FROM landed_records
    WHERE dataset = 'challenges' AND is_sound
)
SELECT
    * EXCLUDE (file_name, record_no, landed_at, dttm_created, dttm_updated),
    {
        'created': max(dttm_created) OVER challenge,
        'updated': max(dttm_updated) OVER challenge,
        'first_landed': min(landed_at) OVER challenge,
        'last_landed': max(landed_at) OVER challenge
    } AS times
FROM states
WINDOW challenge AS (PARTITION BY sbc_name, rating, category)
QUALIFY row_number() OVER (challenge ORDER BY file_name DESC, record_no DESC) = 1
