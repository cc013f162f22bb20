-- uses: price_index_regular
SELECT * FROM price_index_regular WHERE rounded_date >= DATE '2024-10-21'
