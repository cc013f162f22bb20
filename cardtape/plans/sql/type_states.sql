-- The stored card types, followed by the records of the sound type files.
-- uses: landed_records
SELECT '' AS file_name, 0 AS record_no, * FROM card_types
UNION ALL
SELECT
    file_name, record_no, f[1] || '-' || array_to_string((f[3:8] || [f[2]])::INT[], '-'),
    f[1], f[2]::INT, f[3]::INT, f[4]::INT, f[5]::INT, f[6]::INT, f[7]::INT, f[8]::INT, f[9]
FROM landed_records
WHERE dataset = 'types' AND is_sound
