SELECT * REPLACE (
    if(pack IS NULL, NULL, to_json(pack)::VARCHAR) AS pack,
    updated_at - to_microseconds((epoch_us(updated_at) % 1000 + 1000) % 1000) AS updated_at)
FROM item_catalog
