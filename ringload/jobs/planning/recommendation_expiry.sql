WITH ${latest_recs},
expiries AS (
    SELECT user_id, (scored_at + INTERVAL 604800 SECOND)::DATE AS expiry_day FROM latest_recs WHERE scored_at IS NOT NULL
),
last_days AS (SELECT max(expiry_day) AS last_day FROM expiries GROUP BY user_id)
SELECT expiry_day, count(*) AS expiring_rows,
       (SELECT count(*) FROM last_days WHERE last_day = expiries.expiry_day) AS emptied_partitions,
       (SELECT count(*) FROM expiries later WHERE later.expiry_day > expiries.expiry_day) AS rows_left
FROM expiries GROUP BY expiry_day
