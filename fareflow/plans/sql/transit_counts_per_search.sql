SELECT departure_city, arrival_city, flight_date, fetch_date, data_get_time, transit_city, count(*) AS n_offers
FROM offers GROUP BY departure_city, arrival_city, flight_date, fetch_date, data_get_time, transit_city
