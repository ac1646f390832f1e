WITH keyed AS (
    SELECT 'user' AS candidate, [user_id::VARCHAR] AS part, [item_id::VARCHAR] AS rest FROM user_recs
    UNION ALL SELECT 'user_surface', [user_id::VARCHAR], [surface, item_id::VARCHAR] FROM user_recs
    UNION ALL SELECT 'composite', [user_id::VARCHAR, surface], [item_id::VARCHAR] FROM user_recs
    UNION ALL SELECT 'item', [item_id::VARCHAR], [user_id::VARCHAR] FROM user_recs
    UNION ALL SELECT 'run', [run_id::VARCHAR], [user_id::VARCHAR, surface, item_id::VARCHAR] FROM user_recs
),
partitions AS (
    SELECT candidate, count(*) AS kept, count(DISTINCT rest) AS keys
    FROM keyed WHERE list_count(part || rest) = len(part || rest) GROUP BY candidate, part
)
SELECT candidate, ((SELECT count(*) FROM user_recs) - coalesce(sum(kept), 0))::BIGINT AS null_key_rows,
       coalesce(sum(keys), 0)::BIGINT AS table_rows, coalesce(sum(kept - keys), 0)::BIGINT AS overwritten_rows,
       count(keys) AS partition_count, coalesce(max(keys), 0) AS max_partition_rows
FROM (VALUES ('user'), ('user_surface'), ('composite'), ('item'), ('run')) candidates(candidate)
LEFT JOIN partitions USING (candidate) GROUP BY candidate
