-- The distinct segment rows, each with the numbers of its rules and its other lines.
WITH stripped AS (
    SELECT
        *,
        [regexp_replace(line, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') FOR line IN requirements]
            AS lines
    FROM (SELECT DISTINCT * FROM challenge_segments)
),
parsed AS (
    SELECT
        *,
        [
            {
                'line': line,
                'rule': regexp_extract(
                    lower(line),
                    '^(team rating: at least|chemistry: at least|squad size:) \d{1,3}$',
                    1
                ),
                'n': try_cast(regexp_extract(line, '\d+$') AS INT)
            }
            FOR line IN lines IF line <> ''
        ] AS items
    FROM stripped
)
SELECT
    sbc_link, scrape_timestamp, segment_name, reward,
    list_max([item.n FOR item IN items IF item.rule LIKE 'team%']) AS min_team_rating,
    list_max([item.n FOR item IN items IF item.rule LIKE 'chemistry%']) AS min_chemistry,
    list_max([item.n FOR item IN items IF item.rule LIKE 'squad%']) AS num_players,
    [item.line FOR item IN items IF item.rule = ''] AS specific_requirements,
    scrape_timestamp = max(scrape_timestamp) OVER (PARTITION BY sbc_link) AS is_newest,
    scrape_timestamp = max(scrape_timestamp) OVER (PARTITION BY sbc_link, scrape_timestamp::DATE)
        AS is_newest_of_day
FROM parsed
