SELECT offer_id FROM offers
WHERE coalesce(flight_no, '') <> '' OR coalesce(departure_time, '') <> ''
