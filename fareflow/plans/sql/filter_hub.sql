SELECT offer_id, transit_city FROM offers WHERE coalesce(contains(transit_city, '上海'), false)
