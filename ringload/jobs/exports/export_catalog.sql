WITH ${judged_edits},
token_keys AS (
    SELECT *, hex(encode(sku)) AS key_hex FROM judged_edits WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY sku, locale ORDER BY updated_at DESC NULLS LAST, edit_id DESC NULLS LAST) = 1
),
${tokens}
SELECT sku, locale, edit_id, title, tags, category_paths, price, listed, released, thumb,
       updated_at - to_microseconds((epoch_us(updated_at) % 1000 + 1000) % 1000) AS updated_at, token
FROM token_keys JOIN tokens USING (key_hex)
