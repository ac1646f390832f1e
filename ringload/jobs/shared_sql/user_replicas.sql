-- From tokens to replicas(key_hex, token, replica_nodes), by each node's distance up the ring.
replicas AS (
    SELECT key_hex, token, list(node_name ORDER BY distance)[1:3] AS replica_nodes
    FROM (SELECT key_hex, token, node_name,
                 min((ring_token::HUGEINT - token + 18446744073709551616) % 18446744073709551616) AS distance
          FROM tokens, ring_tokens GROUP BY ALL)
    GROUP BY key_hex, token
)
