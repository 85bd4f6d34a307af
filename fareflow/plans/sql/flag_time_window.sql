SELECT offer_id, coalesce(substr(depart_clock, 1, 2) IN ('15', '16', '17'), false) AS in_window
FROM (SELECT offer_id, CASE WHEN regexp_matches(departure_time, '[0-9]{1,2}:[0-9]{2}') THEN lpad(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), 5, '0') END AS depart_clock FROM offers) t
