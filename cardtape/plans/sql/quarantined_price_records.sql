-- uses: landed_records
SELECT
    file_name, record_no, coalesce(fault, 'same_file') AS reason,
    if(fault = 'bad_field', header[bad_field], NULL) AS field_name,
    if(fault = 'bad_field', f[bad_field], NULL) AS field_value
FROM landed_records
WHERE dataset = 'prices' AND NOT is_sound
