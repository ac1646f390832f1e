WITH token_keys AS (
    SELECT l_orderkey, l_linenumber, lpad(hex(l_orderkey), 16, '0') AS key_hex
    FROM lineitem WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL
),
${tokens}
SELECT ((token::HUGEINT + 9223372036854775808) * 4 // 18446744073709551616)::INT AS range_id,
       count(DISTINCT (l_orderkey, l_linenumber)) AS row_count, count(DISTINCT l_orderkey) AS partition_count,
       min(token) AS min_token, max(token) AS max_token, count(*) - row_count AS overwritten_rows
FROM token_keys JOIN tokens USING (key_hex) GROUP BY range_id
