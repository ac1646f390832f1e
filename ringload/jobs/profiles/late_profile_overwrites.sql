WITH ${profile_winners}
SELECT new.user_id, new.export_day, new.updated_at, old.export_day AS replaced_day, old.updated_at AS replaced_updated_at
FROM daily_updates new ASOF JOIN daily_updates old ON new.user_id = old.user_id AND new.export_day > old.export_day
WHERE coalesce(new.updated_at < old.updated_at, false)
