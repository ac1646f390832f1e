WITH ${profile_winners},
merged AS (
    SELECT coalesce(p.user_id, u.user_id) AS user_id, display_name, home_region,
           if(u.user_id IS NULL, p.segment, u.segment) AS segment,
           if(u.user_id IS NULL, p.points, u.points) AS points, signup_day,
           if(u.user_id IS NULL, p.updated_at, u.updated_at) AS updated_at
    FROM first_profiles p FULL JOIN last_updates u ON p.user_id = u.user_id
)
SELECT * REPLACE (updated_at - to_microseconds((epoch_us(updated_at) % 1000 + 1000) % 1000) AS updated_at) FROM merged
