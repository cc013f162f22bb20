-- uses: load_price_ticks
SELECT * FROM load_price_ticks
