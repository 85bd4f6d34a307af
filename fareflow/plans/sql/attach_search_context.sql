SELECT item_id, item_pos, departure_city, arrival_city, flight_date, fetch_date, date_trunc('second', fetched_at) AS data_get_time
FROM raw_items
