-- The cards of each page, once for every dataset that accepts the page.
-- uses: listing_field_arrays, listing_alignment_check
SELECT *
FROM (
    SELECT
        capture_id,
        generate_subscripts(name, 1)::INT AS card_no,
        unnest(COLUMNS(* EXCLUDE (capture_id)))
    FROM listing_field_arrays
)
JOIN listing_alignment_check USING (capture_id)
JOIN (SELECT capture_id, fetched_at AS dttm_price FROM listing_pages) USING (capture_id)
WHERE status = 'accepted' AND card_no IS NOT NULL
