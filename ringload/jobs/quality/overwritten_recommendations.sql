WITH ${loadable_recs},
versions AS (
    SELECT *, max(scored_at) OVER (PARTITION BY user_id, surface, item_id) AS latest
    FROM (SELECT *, count(*) AS copies FROM loadable_recs GROUP BY ALL)
)
SELECT user_id, surface, item_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count, max(latest) AS latest_at,
       count(*) FILTER (scored_at IS NOT DISTINCT FROM latest) > 1 AS tied_latest
FROM versions GROUP BY user_id, surface, item_id HAVING row_count > 1
