WITH ${profile_winners}
SELECT user_id, export_day, segment, points,
       updated_at - to_microseconds((epoch_us(updated_at) % 1000 + 1000) % 1000) AS updated_at
FROM last_updates
