SELECT run_id, first_value(if(run_state = 'SUCCESS', run_id, NULL) IGNORE NULLS) OVER earlier AS reusable_run_id,
       count(*) FILTER (run_state = 'SUCCESS') OVER earlier AS earlier_successes
FROM als_runs
WINDOW earlier AS (
    PARTITION BY alpha, reg_param, factor_rank, max_iter, user_col, item_col, rating_col, user_blocks, item_blocks,
                 implicit_prefs
    ORDER BY started_at NULLS LAST, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY earlier_successes > 0
