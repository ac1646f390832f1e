WITH ${profile_winners}
SELECT coalesce(p.user_id, u.user_id) AS user_id, display_name, home_region,
       if(u.user_id IS NULL, p.segment, u.segment) AS segment, if(u.user_id IS NULL, p.points, u.points) AS points,
       export_day
FROM first_profiles p FULL JOIN last_updates u ON p.user_id = u.user_id
