WITH writes AS (
    SELECT *, date_trunc('second', updated_at) + INTERVAL 2160000 SECOND > TIMESTAMP '2025-03-29' AS live
    FROM (SELECT *, true AS is_full FROM user_profiles UNION ALL BY NAME SELECT *, false AS is_full FROM profile_updates)
    WHERE user_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT user_id,
       first(if(live, display_name, NULL) ORDER BY updated_at DESC, display_name DESC NULLS LAST)
           FILTER (is_full) AS display_name,
       first(if(live, home_region, NULL) ORDER BY updated_at DESC, home_region DESC NULLS LAST)
           FILTER (is_full) AS home_region,
       first(if(live, segment, NULL) ORDER BY updated_at DESC, segment DESC NULLS LAST) AS segment,
       first(if(live, points, NULL) ORDER BY updated_at DESC, points DESC NULLS LAST) AS points
FROM writes GROUP BY user_id HAVING bool_or(live)
