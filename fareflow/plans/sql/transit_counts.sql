SELECT transit_city, n_offers,
       CAST(row_number() OVER (ORDER BY n_offers DESC, transit_city ASC NULLS LAST) AS INTEGER) AS rank_pos
FROM (SELECT transit_city, count(*) AS n_offers FROM offers GROUP BY transit_city) t
