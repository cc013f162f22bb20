-- uses: kept_ticks, regular_buckets
WITH special AS (
    SELECT rating, rounded_date, avg(price) AS special_price
    FROM kept_ticks
    WHERE phase = 1
    GROUP BY ALL
)
SELECT
    special.*,
    if(regular.rounded_date >= special.rounded_date - INTERVAL 24 HOUR, regular.rounded_date, NULL)
        AS regular_date,
    if(regular_date IS NULL, NULL, avg_price) AS regular_price,
    special_price / nullif(regular_price, 0) AS premium
FROM special
ASOF LEFT JOIN regular_buckets AS regular
    ON regular.rating = special.rating AND regular.rounded_date < special.rounded_date
