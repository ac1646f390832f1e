WITH ${latest_recs},
token_keys AS (
    SELECT user_id, count(*) AS updates, lpad(hex(user_id), 16, '0') AS key_hex
    FROM profile_updates WHERE user_id IS NOT NULL GROUP BY user_id
),
${tokens},
requests AS (
    SELECT 'many' AS request_name, * FROM token_keys
    UNION ALL (SELECT 'few', * FROM token_keys ORDER BY updates DESC, user_id LIMIT 3)
)
SELECT request_name, user_id, surface, item_id,
       ((token::HUGEINT + 9223372036854775808) * 16 // 18446744073709551616)::INT AS range_id,
       item_id IS NOT NULL AS found, run_id, score
FROM requests JOIN tokens USING (key_hex) LEFT JOIN latest_recs USING (user_id)
