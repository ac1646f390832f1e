WITH ${loadable_recs},
export_days AS (SELECT DATE '2025-03-08' + 7 * week::INT AS read_day FROM range(4) AS weeks(week)),
writes AS (
    SELECT *, coalesce((SELECT min(read_day) FROM export_days WHERE read_day > scored_at),
                       DATE '2025-03-29') AS written_day
    FROM loadable_recs
)
SELECT read_day, user_id, surface, item_id, score, written_day
FROM export_days JOIN writes ON read_day >= written_day AND read_day < written_day + 14
QUALIFY row_number() OVER (
    PARTITION BY read_day, user_id, surface, item_id
    ORDER BY written_day DESC, scored_at DESC NULLS LAST, run_id DESC NULLS LAST, score DESC NULLS LAST) = 1
