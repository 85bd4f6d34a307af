SELECT item_id, CASE WHEN transfer_text IS NULL THEN '' WHEN contains(transfer_text, '上海') THEN '上海' ELSE regexp_extract(transfer_text, '转([\x{4E00}-\x{9FA5}]+)', 1) END AS transit_city
FROM raw_items
