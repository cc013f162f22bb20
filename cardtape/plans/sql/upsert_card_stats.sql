-- uses: landed_records
WITH states AS (
    SELECT '' AS file_name, 0 AS record_no, * FROM card_stats
    UNION ALL
    SELECT
        file_name, record_no, f[1] || '-' || array_to_string(f[6:12]::INT[], '-'),
        f[1], f[2], f[3]::INT, f[4]::INT, f[5],
        f[6]::INT, f[7]::INT, f[8]::INT, f[9]::INT, f[10]::INT, f[11]::INT, f[12]::INT
    FROM landed_records
    WHERE dataset = 'stats' AND is_sound
)
SELECT * EXCLUDE (file_name, record_no)
FROM states
QUALIFY row_number() OVER (PARTITION BY p_oid ORDER BY file_name DESC, record_no DESC) = 1
