SELECT min(offer_id) AS offer_id, flight_no, airline_name, aircraft_type, departure_city, departure_airport, departure_terminal, departure_time, arrival_city, arrival_airport, arrival_terminal, arrival_time, arrival_next_day, duration, price, transit_city, flight_date, data_get_time, fetch_date, item_pos
FROM offers GROUP BY ALL
