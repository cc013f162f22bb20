-- uses: price_index_regular
SELECT * FROM price_index_regular
