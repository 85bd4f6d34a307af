SELECT offer_id, pos FROM (
  SELECT offer_id, CAST(row_number() OVER (PARTITION BY departure_city, arrival_city, flight_date, fetch_date, data_get_time ORDER BY item_pos, offer_id) AS INTEGER) AS pos FROM offers
) t WHERE pos <= 5
