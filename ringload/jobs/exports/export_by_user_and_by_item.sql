SELECT item_id, user_id, surface, run_id, score
FROM user_recs
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND (reasons IS NULL OR list_count(reasons) = len(reasons))
QUALIFY row_number() OVER (
    PARTITION BY item_id, user_id
    ORDER BY scored_at DESC NULLS LAST, surface DESC NULLS LAST, run_id DESC NULLS LAST, score DESC NULLS LAST) = 1
