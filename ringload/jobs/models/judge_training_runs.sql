WITH ranked AS (
    SELECT run_id, user_id, surface, item_id, max(max(scored_at)) OVER list AS listed_at,
           row_number() OVER (list ORDER BY max(score) DESC, item_id) AS place
    FROM user_recs
    WHERE run_id IS NOT NULL AND user_id IS NOT NULL AND surface IS NOT NULL AND item_id IS NOT NULL
      AND scored_at IS NOT NULL AND NOT isnan(score)
    GROUP BY run_id, user_id, surface, item_id
    WINDOW list AS (PARTITION BY run_id, user_id, surface)
),
lists AS (SELECT DISTINCT run_id, user_id, surface, listed_at FROM ranked),
relevant AS (
    SELECT DISTINCT run_id, user_id, surface, item_id FROM lists JOIN item_ratings USING (user_id)
    WHERE item_id IS NOT NULL AND rating BETWEEN 4 AND 5 AND rated_at > listed_at
),
judged AS (
    SELECT run_id, user_id, surface, count(*) AS items, count(*) FILTER (place <= 10) AS hits,
           coalesce(sum(1 / log2(place + 1)) FILTER (place <= 10), 0) AS gain
    FROM relevant LEFT JOIN ranked USING (run_id, user_id, surface, item_id) GROUP BY ALL
)
SELECT run_id, count(*) AS list_count, count(items) AS judged_lists,
       avg(hits / 10) AS precision_at_10, avg(hits / items) AS recall_at_10,
       avg(gain / list_sum(list_transform(range(least(items, 10)), lambda n: 1 / log2(n + 2)))) AS ndcg_at_10
FROM lists LEFT JOIN judged USING (run_id, user_id, surface) GROUP BY run_id
