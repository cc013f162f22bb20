-- Each card's lowest offer at every capture time.
SELECT p_oid, dttm_price, min(price) AS price FROM price_ticks WHERE price > 0 GROUP BY ALL
