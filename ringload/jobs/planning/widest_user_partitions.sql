WITH ${latest_recs},
sizes AS (
    SELECT user_id, count(*) AS row_count,
           sum(28 + strlen(surface) + coalesce(list_sum(list_transform(reasons, lambda reason: strlen(reason))), 0))::BIGINT
               AS payload_bytes
    FROM latest_recs GROUP BY user_id
)
SELECT user_id, row_number() OVER (ORDER BY payload_bytes DESC, user_id)::INT AS size_rank, row_count, payload_bytes,
       payload_bytes / sum(payload_bytes) OVER () AS byte_share
FROM sizes QUALIFY size_rank <= 100
