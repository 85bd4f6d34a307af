SELECT offer_id,
       concat_ws('-', coalesce(departure_city, 'nan'), coalesce(arrival_city, 'nan'),
                 coalesce(strftime(flight_date, '%Y-%m-%d'), 'nan'), coalesce(departure_time, 'nan')) AS itinerary_key
FROM offers
