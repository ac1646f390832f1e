WITH ${profile_winners},
writes AS (
    SELECT user_id, DATE '0001-01-01' AS export_day, segment, points FROM first_profiles
    UNION ALL SELECT user_id, export_day, segment, points FROM daily_updates
),
compared AS (
    SELECT new.export_day, old.user_id IS NULL AS inserted,
           new.segment IS DISTINCT FROM old.segment OR new.points IS DISTINCT FROM old.points AS differs,
           (new.segment IS NULL AND old.segment IS NOT NULL) OR (new.points IS NULL AND old.points IS NOT NULL) AS blanked
    FROM daily_updates new ASOF LEFT JOIN writes old ON new.user_id = old.user_id AND new.export_day > old.export_day
)
SELECT export_day, count(*) FILTER (inserted) AS inserted_keys,
       count(*) FILTER (NOT inserted AND differs) AS changed_keys,
       count(*) FILTER (NOT inserted AND NOT differs) AS unchanged_keys, count(*) FILTER (blanked) AS blanked_keys,
       (SELECT count(DISTINCT user_id) FROM writes WHERE writes.export_day <= compared.export_day) AS table_rows
FROM compared GROUP BY export_day
