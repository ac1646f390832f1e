WITH ${latest_recs}
SELECT user_id, surface,
       list(item_id::VARCHAR ORDER BY score DESC, item_id)[1:10] AS item_ids,
       list(coalesce(reasons, []) ORDER BY score DESC, item_id)[1:10] AS reasons,
       max(score) AS top_score
FROM latest_recs WHERE NOT isnan(score) GROUP BY user_id, surface
