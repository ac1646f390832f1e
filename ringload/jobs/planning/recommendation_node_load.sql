WITH ${latest_recs},
token_keys AS (SELECT lpad(hex(user_id), 16, '0') AS key_hex, count(*) AS keys FROM latest_recs GROUP BY user_id),
${tokens},
${user_replicas},
copies AS (
    SELECT keys, replica_nodes[1] AS owner, unnest(replica_nodes) AS node_name FROM token_keys JOIN replicas USING (key_hex)
),
loads AS (
    SELECT node_name, count(*) FILTER (owner = node_name) AS owned_partitions,
           coalesce(sum(keys) FILTER (owner = node_name), 0)::BIGINT AS owned_rows,
           coalesce(sum(keys), 0)::BIGINT AS replica_rows
    FROM (SELECT DISTINCT node_name FROM ring_tokens) LEFT JOIN copies USING (node_name) GROUP BY node_name
)
SELECT *, replica_rows / nullif(avg(replica_rows) OVER (), 0) AS load_factor FROM loads
