-- Every record of every dataset's files, with its fields and its own and its file's faults.
-- uses: routed_files
WITH records AS (
    SELECT
        * EXCLUDE (lines),
        unnest(lines[2:]) AS line,
        generate_subscripts(lines[2:], 1) AS record_no
    FROM routed_files
    WHERE dataset IS NOT NULL
),
parted AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS parts FROM records
),
unquoted AS (
    SELECT
        *,
        array_to_string(parts, ',') <> line OR len(parts) <> len(header) AS is_malformed,
        [nullif(if(part[1] = '"', replace(part[2:-2], '""', '"'), part), '') FOR part IN parts] AS f
    FROM parted
),
judged AS (
    SELECT
        *,
        list_position([
            CASE
                WHEN f[i] IS NULL THEN forms[i] = lower(forms[i])
                WHEN upper(forms[i]) = 'I' THEN regexp_full_match(f[i], '\d{1,9}')
                WHEN forms[i] = 'A' THEN regexp_full_match(f[i], '\d{1,9}(\.\d+)?[kKmM]?')
                WHEN forms[i] = 'D' THEN try_cast(f[i] AS TIMESTAMP) IS NOT NULL
                    AND regexp_full_match(f[i], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
                WHEN forms[i] = 'J' THEN coalesce(
                    json_type(try_cast(f[i] AS JSON)) = 'ARRAY'
                    AND list_has_all(['VARCHAR'], json_type(try_cast(f[i] AS JSON), '$[*]')),
                    false
                )
                ELSE true
            END
            FOR i IN generate_series(1, len(f))
        ], false) AS bad_field
    FROM unquoted
)
SELECT
    file_name, landed_at, dataset, record_no, header, f, bad_field,
    CASE
        WHEN forms IS NULL THEN 'bad_header'
        WHEN is_malformed THEN 'malformed'
        WHEN bad_field IS NOT NULL THEN 'bad_field'
    END AS fault,
    count(fault) OVER (PARTITION BY file_name) = 0 AS is_sound
FROM judged
