-- uses: price_index_regular
WITH spans AS (
    SELECT rating, min(rounded_date) AS oldest, max(max(rounded_date)) OVER () AS newest
    FROM price_index_regular
    GROUP BY rating
),
slots AS (
    SELECT rating, unnest(generate_series(oldest, newest, INTERVAL 15 MINUTE)) AS slot FROM spans
)
SELECT
    slots.rating, slot, rounded_date AS observed_at, index, avg_price,
    rounded_date < slot AS is_filled, isodow(slot) >= 6 AS is_weekend
FROM slots
ASOF JOIN price_index_regular AS seen ON seen.rating = slots.rating AND rounded_date <= slot
