-- uses: trailing_averages
SELECT rating, label, row_no, coalesce(format('{:,}', round_even(amount, 0)::BIGINT), '') AS cell
FROM (
    SELECT
        rating, row_no,
        unnest(['1 Day', '3 Days', '7 Days', '7-14 Days']) AS label,
        unnest([
            avg_price_last_day, avg_price_last_3_days, avg_price_last_week, avg_price_previous_week
        ]) AS amount
    FROM trailing_averages
)
