WITH tiered AS (
  SELECT *, CASE WHEN transit_city = '上海' THEN 0 WHEN coalesce(contains(transit_city, '上海'), false) THEN 1 ELSE 2 END AS tier
  FROM offers
)
SELECT offer_id, tier FROM (
  SELECT offer_id, tier, min(tier) OVER (PARTITION BY departure_city, arrival_city, flight_date, fetch_date, data_get_time) AS min_tier FROM tiered
) t WHERE tier = min_tier
