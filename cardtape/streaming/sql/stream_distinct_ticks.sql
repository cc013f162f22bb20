SELECT DISTINCT p_oid, rating, dttm_price, price FROM price_ticks
