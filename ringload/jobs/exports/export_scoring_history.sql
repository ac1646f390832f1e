WITH ${loadable_recs},
floored AS (
    SELECT * REPLACE (scored_at - to_microseconds((epoch_us(scored_at) % 1000 + 1000) % 1000) AS scored_at),
           scored_at::DATE AS scored_day
    FROM loadable_recs WHERE scored_at IS NOT NULL
),
token_keys AS (
    SELECT *, '0008' || lpad(hex(user_id), 16, '0') || '00'
              || '0004' || lpad(hex(scored_day - DATE '1970-01-01' + 2147483648), 8, '0') || '00' AS key_hex
    FROM floored
    QUALIFY row_number() OVER (
        PARTITION BY user_id, scored_at, surface, item_id ORDER BY run_id DESC NULLS LAST, score DESC NULLS LAST) = 1
),
${tokens}
SELECT user_id, scored_day, scored_at, surface, item_id, run_id, score, token
FROM token_keys JOIN tokens USING (key_hex)
