WITH ${latest_recs},
token_keys AS (
    SELECT *, '0008' || lpad(hex(user_id), 16, '0') || '00'
              || lpad(hex(strlen(surface)), 4, '0') || hex(encode(surface)) || '00' AS key_hex
    FROM latest_recs
),
${tokens}
SELECT user_id, surface, item_id, run_id, score, token FROM token_keys JOIN tokens USING (key_hex)
