WITH ${judged_edits}
SELECT updated_at::DATE AS edit_day, coalesce(reason, 'accepted') AS verdict, count(DISTINCT edit_id) AS edit_count,
       edit_count / sum(edit_count) OVER (PARTITION BY edit_day) AS day_share
FROM judged_edits GROUP BY edit_day, verdict
