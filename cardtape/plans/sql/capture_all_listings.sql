-- uses: listed_cards, listing_alignment_check
WITH counted AS (
    SELECT dataset, 1 AS rejected_pages, 0 AS records, 0 AS refused_records
    FROM listing_alignment_check
    WHERE status = 'misaligned'
    UNION ALL
    SELECT
        dataset, 0, 1,
        regexp_matches(
            concat_ws(
                ' ', '', rating, pace, shooting, passing, dribbling, defending, physicality,
                if(dataset = 'prices', price, NULL),
                if(dataset = 'stats', weak_foot || ' ' || skills, NULL)
            ),
            ' \d{10}'
        )::INT
    FROM listed_cards
)
SELECT dataset, sum(COLUMNS(* EXCLUDE (dataset)))::BIGINT FROM counted GROUP BY dataset
