WITH ${latest_recs}
SELECT user_id, count(*) AS row_count,
       3 * count(*) - count(run_id) - count(score) - count(scored_at) AS null_cells,
       count(*) AS replaced_collections, null_cells + replaced_collections AS tombstones, tombstones > 1000 AS over_warning
FROM latest_recs GROUP BY user_id
