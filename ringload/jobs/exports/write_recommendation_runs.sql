WITH ${latest_recs},
token_keys AS (SELECT lpad(hex(user_id), 16, '0') AS key_hex FROM latest_recs),
${tokens}
SELECT user_id, surface, item_id, token,
       ((token::HUGEINT + 9223372036854775808) * 16 // 18446744073709551616)::INT AS range_id,
       row_number() OVER (PARTITION BY range_id ORDER BY token, user_id, surface, item_id) AS row_position
FROM latest_recs JOIN tokens ON key_hex = lpad(hex(user_id), 16, '0')
