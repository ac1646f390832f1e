WITH ${signed_runs},
${loadable_recs}
SELECT signature, user_id, surface, item_id, run_id, score
FROM loadable_recs JOIN signed_runs USING (run_id)
QUALIFY row_number() OVER (
    PARTITION BY signature, user_id, surface, item_id
    ORDER BY scored_at DESC NULLS LAST, run_id DESC NULLS LAST, score DESC NULLS LAST) = 1
