-- Each landed file with its dataset, its records, and the form of each field that its header
-- calls for: Text, Integer, Amount, Date and time or Json, in lower case if it may be empty.
SELECT
    file_name, landed_at,
    MAP {
        'card_prices_': 'prices', 'card_types_': 'types', 'card_stats_': 'stats',
        'sbc_': 'challenges', 'sbc_detail_': 'segments'
    }[regexp_extract(file_name, '(?s)^(\D+)\d.*\.csv$', 1)] AS dataset,
    [
        line FOR line IN regexp_extract_all(
            file_text,
            '((?:"(?:[^"]|"")*"|[^",\n]*?)(?:,(?:"(?:[^"]|"")*"|[^",\n]*?))*|[^\n]*?)(?:\r?\n|$)',
            1
        ) IF line <> ''
    ] AS lines,
    string_split(lines[1], ',') AS header,
    CASE dataset || ':'
        || replace(lines[1], 'pace,shooting,passing,dribbling,defending,physicality', '*')
        WHEN 'prices:name,rating,price,*,dttm_price' THEN 'TIAIIIIIID'
        WHEN 'types:name,rating,*,player_type' THEN 'TIIIIIIIt'
        WHEN 'stats:name,strong_foot,weak_foot,skills,position,*,rating' THEN 'TtiitIIIIIII'
        WHEN 'challenges:Player Name,Rating,Description,Total Challenges,Expires In,Price,'
            || 'SBC Link,dttm_scraped,Type' THEN 'TttitttDt'
        WHEN 'segments:sbc_link,scrape_timestamp,segment_name,reward,requirements' THEN 'TDttJ'
        WHEN 'segments:sbc_link,scrape_timestamp,segment_name,reward,requirements,segment_cost'
            THEN 'TDttJt'
    END AS forms
FROM landing_files
