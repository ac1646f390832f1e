WITH token_keys AS (
    SELECT user_id, item_id, lpad(hex(user_id), 16, '0') AS key_hex FROM item_ratings WHERE item_id IS NOT NULL
),
${tokens}
SELECT ((token::HUGEINT + 9223372036854775808) * 16 // 18446744073709551616)::INT AS range_id,
       count(*) AS received_rows, count(DISTINCT (user_id, item_id)) AS table_rows,
       count(DISTINCT user_id) AS partition_count, min(token) AS min_token, max(token) AS max_token
FROM token_keys JOIN tokens USING (key_hex) GROUP BY range_id
