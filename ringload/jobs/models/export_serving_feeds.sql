WITH entries AS (
    SELECT item_id, listed, title, price FROM item_catalog WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC NULLS LAST, edit_id DESC) = 1
),
rated AS (SELECT DISTINCT user_id, item_id FROM item_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
scores AS (
    SELECT user_id, item_id, max(score) FILTER (isfinite(score)) AS score FROM user_recs
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
users AS (SELECT user_id FROM scores UNION SELECT user_id FROM user_profiles WHERE user_id IS NOT NULL),
offered AS (
    SELECT item_id, count(user_id) AS raters FROM entries LEFT JOIN rated USING (item_id) WHERE listed GROUP BY item_id
),
places AS (
    SELECT user_id, item_id, score, (row_number() OVER (
               PARTITION BY user_id ORDER BY score DESC NULLS LAST, if(score IS NULL, raters, 0) DESC, item_id
           ))::INT AS list_position
    FROM (FROM users, offered) ANTI JOIN rated USING (user_id, item_id) LEFT JOIN scores USING (user_id, item_id)
    QUALIFY list_position <= 10
)
SELECT user_id, list_position, item_id, if(score IS NULL, 'popular', 'model') AS origin, score, title, price
FROM places JOIN entries USING (item_id)
