-- uses: price_index_regular
SELECT range_label, rounded_date, rating, index, avg_price, range_label = '1d' AS is_default
FROM (
    SELECT
        *,
        unnest(['1d', '7d', '14d', '30d', 'All']) AS range_label,
        unnest([1, 7, 14, 30, NULL]) AS span
    FROM price_index_regular
)
WHERE span IS NULL
    OR rounded_date + to_days(span) >= (SELECT max(rounded_date) FROM price_index_regular)
