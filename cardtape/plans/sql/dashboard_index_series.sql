-- uses: publish_extracts
SELECT
    rating,
    row_number() OVER (PARTITION BY rating ORDER BY rounded_date)::INT AS point_no,
    rounded_date, index,
    'Rating ' || rating AS label,
    rating IN (84, 85, 87, 88) AS shown_by_default
FROM publish_extracts
WHERE rating BETWEEN 83 AND 91
