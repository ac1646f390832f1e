"""Route partitions to the nodes of a token ring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import columns
from ringload.functions.tokens import (
    MAX_TOKEN,
    MIN_TOKEN,
    TOKEN,
    token_range,
    with_token,
)
from ringload.plans.spec import TableSpec
from ringload.sources.local import create_local_dataframe

OWNER = "owner_node"
REPLICAS = "replica_nodes"

# A ring has one entry per virtual node, regardless of data volume: about 256,000 for 1,000 nodes.
MAX_RING_TOKENS = 1_000_000


class Ring:
    """The target cluster's token ring, built from a DataFrame of ``ring_token`` and ``node_name``.

    A token is owned by the node with the smallest ring token at or above it, wrapping around. Its
    replicas are the first ``replication_factor`` distinct nodes clockwise, starting with the owner.
    """

    def __init__(self, ring_tokens_df: DataFrame, replication_factor: int = 3):
        entries = (
            ring_tokens_df.select("ring_token", "node_name")
            .limit(MAX_RING_TOKENS + 1)
            .collect()
        )
        if len(entries) > MAX_RING_TOKENS:
            raise ValueError(
                f"a ring of more than {MAX_RING_TOKENS} tokens is not a cluster's ring"
            )
        entries.sort()
        self._spark = ring_tokens_df.sparkSession
        self._ends = [token for token, _ in entries]
        self._nodes = [node for _, node in entries]
        self._replication = replication_factor

    def nodes(self) -> DataFrame:
        """Return one row per ``node_name``."""
        return create_local_dataframe(
            self._spark,
            [(node,) for node in sorted(set(self._nodes))],
            "node_name string",
        )

    def route(self, df: DataFrame) -> DataFrame:
        """Add ``owner_node`` and ``replica_nodes`` based on the ``token`` column, without a shuffle.

        Looking up a token's segment is a range join. Splitting the ring into as many equal-width bins as
        it has segments turns that into a hash join with about two candidate segments per row.
        """
        num_bins = max(1, len(self._ends))
        overlapping_bins = F.sequence(
            token_range(F.col("_low"), num_bins), token_range(F.col("_high"), num_bins)
        )
        segments_df = self._segments().withColumn("_cell", F.explode(overlapping_bins))
        join_condition = (
            token_range(F.col(TOKEN), num_bins) == F.col("_cell")
        ) & F.col(TOKEN).between(F.col("_low"), F.col("_high"))
        routed_df = df.join(F.broadcast(segments_df), join_condition, "left")
        return routed_df.select(
            *columns(df.columns), F.get(REPLICAS, 0).alias(OWNER), REPLICAS
        )

    def _segments(self) -> DataFrame:
        # Iterate in reverse: a position's replicas are its own node followed by the next position's replicas.
        # The first of the two passes only seeds the replicas for the wraparound.
        replicas, current_replicas = [], []
        for node in reversed(self._nodes * 2):
            current_replicas = [
                node,
                *(other for other in current_replicas if other != node),
            ][: self._replication]
            replicas.append(current_replicas)
        replicas = replicas[len(self._nodes) :][::-1]

        end_tokens = self._ends
        if end_tokens and end_tokens[-1] < MAX_TOKEN:
            end_tokens, replicas = [*end_tokens, MAX_TOKEN], [*replicas, replicas[0]]
        start_tokens = [MIN_TOKEN, *(token + 1 for token in end_tokens)]
        return create_local_dataframe(
            self._spark,
            zip(start_tokens, end_tokens, replicas),
            f"_low long, _high long, {REPLICAS} array<string>",
        )


def node_load(df: DataFrame, spec: TableSpec, ring: Ring) -> DataFrame:
    """Count the partitions and primary keys each node would own, and the keys it would store as a replica.

    ``load_factor`` is a node's replica row count divided by the mean across all nodes.
    """
    keys_df = df.select(*columns(spec.primary_key)).distinct()
    partitions_df = keys_df.groupBy(*columns(spec.partition_key)).agg(
        F.count("*").alias("_keys")
    )
    routed_df = ring.route(with_token(partitions_df, spec.partition_key))
    replicas_df = routed_df.select(
        F.posexplode(REPLICAS).alias("_place", "node_name"), "_keys"
    )
    zero_load_df = ring.nodes().withColumns(
        {"_place": F.lit(-1), "_keys": F.lit(0).cast("long")}
    )
    is_owner = F.col("_place") == 0
    load_df = (
        replicas_df.unionByName(zero_load_df)
        .groupBy("node_name")
        .agg(
            F.count_if(is_owner).alias("owned_partitions"),
            F.sum(F.when(is_owner, F.col("_keys")).otherwise(0)).alias("owned_rows"),
            F.sum("_keys").alias("replica_rows"),
        )
    )
    avg_replica_rows = F.avg("replica_rows").over(Window.partitionBy())
    return load_df.withColumn(
        "load_factor", F.try_divide(F.col("replica_rows"), avg_replica_rows)
    )
