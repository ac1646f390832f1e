WITH token_keys AS (
    SELECT user_id, lpad(hex(user_id), 16, '0') AS key_hex, count(*) AS input_rows
    FROM user_recs WHERE user_id IS NOT NULL GROUP BY user_id
),
${tokens},
${user_replicas}
SELECT user_id, token, replica_nodes[1] AS owner_node, replica_nodes, input_rows
FROM token_keys JOIN replicas USING (key_hex)
