WITH token_keys AS (
    SELECT *, lpad(hex(user_id), 16, '0') AS key_hex
    FROM (SELECT user_id, 'profile' AS kind FROM user_profiles
          UNION ALL SELECT user_id, 'rec' FROM user_recs
          UNION ALL SELECT user_id, 'rating' FROM item_ratings)
),
${tokens}
SELECT user_id, token, count(*) FILTER (kind = 'profile') AS profile_rows, count(*) FILTER (kind = 'rec') AS rec_rows,
       count(*) FILTER (kind = 'rating') AS rating_rows
FROM token_keys JOIN tokens USING (key_hex)
WHERE token < -9223372036854775808 + 2305843009213693952 GROUP BY user_id, token
