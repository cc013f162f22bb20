SELECT * EXCLUDE (loaded_at), min(loaded_at) AS loaded_at, count(*) AS copies
FROM price_ticks
GROUP BY ALL
