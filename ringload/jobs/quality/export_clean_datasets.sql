WITH counts AS (
    SELECT 'als_runs' AS dataset, count(*) AS input_rows, count(DISTINCT run_id) AS distinct_keys,
           count(*) FILTER (run_id IS NULL OR user_col IS NULL OR item_col IS NULL OR rating_col IS NULL
                            OR run_state IS NULL) AS bad_rows
    FROM als_runs
    UNION ALL
    SELECT 'user_profiles', count(*), count(DISTINCT user_id),
           count(*) FILTER (user_id IS NULL OR display_name IS NULL OR home_region IS NULL OR segment IS NULL)
    FROM user_profiles
    UNION ALL
    SELECT 'user_recs', count(*), count(DISTINCT (user_id, surface, item_id)),
           count(*) FILTER (user_id IS NULL OR surface IS NULL OR item_id IS NULL OR reasons IS NULL
                            OR list_count(reasons) < len(reasons))
    FROM user_recs
)
SELECT dataset, input_rows, bad_rows, bad_rows = 0 AS exported, if(bad_rows = 0, distinct_keys, 0) AS table_rows
FROM counts
