SELECT offer_id, CAST(row_number() OVER (PARTITION BY departure_city, arrival_city, flight_date, fetch_date, data_get_time
    ORDER BY CASE WHEN price <> 0 THEN price END ASC NULLS LAST, item_pos ASC NULLS LAST, offer_id) AS INTEGER) AS price_pos
FROM offers
