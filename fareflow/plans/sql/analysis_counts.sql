SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE coalesce(substr(depart_clock, 1, 2) IN ('15', '16', '17'), false)) AS n_in_window,
       (SELECT count(*) FROM (SELECT DISTINCT departure_city, arrival_city, flight_date, departure_time FROM offers) d) AS n_after_dedup
FROM (SELECT CASE WHEN regexp_matches(departure_time, '[0-9]{1,2}:[0-9]{2}') THEN lpad(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), 5, '0') END AS depart_clock FROM offers) t
