-- uses: landed_records
WITH typed AS (
    SELECT
        file_name, f[1] AS card_name, f[2]::INT AS rating,
        replace(replace(upper(f[3]), 'K', 'e3'), 'M', 'e6')::DECIMAL(18, 2) AS price,
        f[4]::INT AS pace, f[5]::INT AS shooting, f[6]::INT AS passing,
        f[7]::INT AS dribbling, f[8]::INT AS defending, f[9]::INT AS physicality,
        f[10]::TIMESTAMP AS dttm_price
    FROM (SELECT file_name, if(dataset = 'prices' AND is_sound, f, NULL) AS f FROM landed_records)
    WHERE f IS NOT NULL
)
SELECT
    file_name,
    concat_ws('-', card_name, pace, shooting, passing, dribbling, defending, physicality, rating)
        AS p_oid,
    * EXCLUDE (file_name)
FROM typed
