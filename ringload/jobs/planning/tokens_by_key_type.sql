WITH typed_keys AS (
    SELECT 'int' AS key_type, right(lpad(hex(points::BIGINT), 16, '0'), 8) AS digits FROM profile_updates
    UNION SELECT 'float', hex(rating::BIT::BLOB) FROM item_ratings WHERE NOT isnan(rating)
    UNION SELECT 'double', hex(reg_param::BIT::BLOB) FROM als_runs WHERE NOT isnan(reg_param)
    UNION SELECT 'bigint', lpad(hex(item_id), 16, '0') FROM item_catalog
    UNION SELECT 'text', hex(encode(sku)) FROM item_catalog
    UNION SELECT 'blob', hex(thumb) FROM item_catalog
    UNION SELECT 'boolean', '0' || listed::INT FROM item_catalog
    UNION SELECT 'date', lpad(hex(released - DATE '1970-01-01' + 2147483648), 8, '0') FROM item_catalog
    UNION SELECT 'timestamp', lpad(hex((micros - (micros % 1000 + 1000) % 1000) // 1000), 16, '0')
          FROM (SELECT epoch_us(updated_at) AS micros FROM item_catalog)
),
token_keys AS (SELECT key_type, lower(digits) AS key_hex FROM typed_keys),
${tokens}
SELECT key_type, key_hex, token FROM token_keys JOIN tokens USING (key_hex)
