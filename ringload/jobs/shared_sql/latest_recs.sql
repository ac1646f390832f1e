${loadable_recs},
-- The surviving row of each key.
latest_recs AS (
    SELECT * FROM loadable_recs
    QUALIFY row_number() OVER (
        PARTITION BY user_id, surface, item_id
        ORDER BY scored_at DESC NULLS LAST, run_id DESC NULLS LAST, score DESC NULLS LAST, reasons DESC NULLS LAST) = 1
)
