WITH amounts AS (
    SELECT
        sbc_name, rating, category, dttm_scraped,
        replace(regexp_replace(price, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g'), ',', '')
            AS amount
    FROM challenge_scrapes
),
valued AS (
    SELECT
        *,
        try_cast(replace(replace(upper(amount), 'K', 'e3'), 'M', 'e6') AS DECIMAL(18, 2)) AS coins
    FROM amounts
    WHERE regexp_full_match(amount, '\d{1,9}(\.\d+)?[kKmM]?')
),
daily AS (
    SELECT
        sbc_name, rating, category, dttm_scraped::DATE AS price_date,
        first(coins ORDER BY dttm_scraped DESC, coins) AS price,
        min(coins) AS low_price, max(coins) AS high_price
    FROM valued
    WHERE coins <> 0
    GROUP BY ALL
)
SELECT
    *,
    lag(price) OVER (PARTITION BY sbc_name, rating, category ORDER BY price_date) AS previous_price
FROM daily
