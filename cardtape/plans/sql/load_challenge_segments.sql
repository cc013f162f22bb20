-- uses: landed_records
SELECT
    file_name, f[1] AS sbc_link, f[2]::TIMESTAMP AS scrape_timestamp, f[3] AS segment_name,
    f[4] AS reward, json_extract_string(f[5], '$[*]') AS requirements, f[6] AS segment_cost
FROM landed_records
WHERE dataset = 'segments' AND is_sound
