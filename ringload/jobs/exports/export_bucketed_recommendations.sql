WITH ${latest_recs}
SELECT user_id, surface, item_id,
       ((row_number() OVER (PARTITION BY user_id ORDER BY surface, item_id) - 1) // 200)::INT AS bucket_no,
       ((count(*) OVER (PARTITION BY user_id) + 199) // 200)::INT AS bucket_count, score
FROM latest_recs
