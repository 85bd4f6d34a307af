SELECT item_id, coalesce(TRY_CAST(regexp_extract(translate(replace(replace(price_text, ',', ''), ' ', ''), '０１２３４５６７８９', '0123456789'), '([0-9]+)', 1) AS BIGINT), 0) AS price
FROM raw_items
