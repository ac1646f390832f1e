WITH ${latest_recs}
SELECT user_id, surface, item_id, score, date_trunc('second', scored_at) + INTERVAL 604800 SECOND AS expires_at,
       date_diff('second', TIMESTAMP '2025-03-29', expires_at) AS seconds_left
FROM latest_recs WHERE expires_at > TIMESTAMP '2025-03-29'
