SELECT offer_id, depart_clock FROM (
  SELECT offer_id, transit_city, CASE WHEN regexp_matches(departure_time, '[0-9]{1,2}:[0-9]{2}') THEN lpad(regexp_extract(departure_time, '[0-9]{1,2}:[0-9]{2}'), 5, '0') END AS depart_clock FROM offers
) t
WHERE coalesce(contains(transit_city, '上海'), false)
  AND coalesce(substr(depart_clock, 1, 2) IN ('15', '16', '17'), false)
