-- The recommendations with a whole key and no null among their reasons.
loadable_recs AS (
    SELECT * FROM user_recs
    WHERE user_id IS NOT NULL AND surface IS NOT NULL AND item_id IS NOT NULL
      AND (reasons IS NULL OR list_count(reasons) = len(reasons))
)
