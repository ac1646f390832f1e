WITH token_keys AS (SELECT blob_id, hex(session_key) AS key_hex FROM session_blobs),
${tokens}
SELECT blob_id, token, ((token::HUGEINT + 9223372036854775808) * 12 // 18446744073709551616)::INT AS range_id
FROM token_keys LEFT JOIN tokens USING (key_hex)
