-- uses: landing_file_audit, landed_records
WITH good AS (
    SELECT
        file_name, count(*) AS ticks,
        sum(try_cast(replace(replace(upper(f[3]), 'K', 'e3'), 'M', 'e6') AS DECIMAL(18, 2)))
            AS price_sum
    FROM landed_records
    WHERE dataset = 'prices' AND fault IS NULL
    GROUP BY file_name
),
files AS (FROM landing_file_audit LEFT JOIN good USING (file_name) WHERE dataset = 'prices')
SELECT
    file_name, 1 AS drain_no,
    CASE files.status WHEN 'sound' THEN 'loaded' WHEN 'empty' THEN 'empty' ELSE 'rejected' END
        AS status,
    records,
    if(files.status = 'sound', ticks, 0) AS ticks,
    if(files.status = 'sound', price_sum, NULL) AS price_sum
FROM files
UNION ALL
SELECT
    file_name, 2, if(ticks IS NULL, 'empty', 'loaded'),
    records - bad_records, coalesce(ticks, 0), price_sum
FROM files
WHERE status = 'bad_record'
