WITH ${latest_recs},
token_keys AS (SELECT lpad(hex(user_id), 16, '0') AS key_hex FROM latest_recs),
${tokens}
SELECT user_id, surface, item_id, run_id, score, reasons,
       scored_at - to_microseconds((epoch_us(scored_at) % 1000 + 1000) % 1000) AS scored_at, token
FROM latest_recs JOIN tokens ON key_hex = lpad(hex(user_id), 16, '0')
