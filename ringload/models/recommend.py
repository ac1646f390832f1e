"""Compute exact top-k recommendations for each user without cross joining users and items.

Items are processed in bounded-size blocks, in descending order of vector norm. Each block is replicated to
every shard of active (``open``) users and merged into their top-k lists. A score is at most the product of
the two vector norms, so a user is finished once the largest remaining item norm cannot beat their k-th score.
Iteration stops when no active users remain. No vectors are collected to the driver.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ringload.models.scoring import update_top_k
from ringload.models.training import ITEM, USER, FactorModel
from ringload.operators.lookup import join_lookup_tables
from ringload.operators.numbering import PRECEDING_COUNT, count_preceding_rows
from ringload.sources.scratch import materialize, get_scratch_dir
from ringload.sources.storage import StagingDirectory

# Maximum size of one block of item ids and vectors.
BLOCK_BYTES = 64 * 2**20
_USERS_PER_SHARD = 200_000
# A block is repartitioned before replication so that each task writes at most this many blocks' worth of data.
_COPIES_PER_TASK = 8
_EMPTY_SLOT = float("-inf")
_USER_LISTS_SCHEMA = f"{USER} long, factors array<float>, item_ids array<long>, scores array<float>, open boolean"


def recommend(
    model: FactorModel, rated: DataFrame, length: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the ``length`` highest-scoring unrated items for each user in the model.

    The result has ``user_id``, ``list_position`` (1-based), ``item_id`` and ``score``. A list is shorter only
    if too few unrated items remain. ``rated`` must have one row per ``user_id`` and ``item_id``.
    """
    spark = rated.sparkSession
    items_per_block = max(1, block_bytes // (8 + 4 * model.rank))
    block_count = -(-model.item_count // items_per_block)
    items = _assign_item_blocks(model, items_per_block, block_count)
    active_users = model.users.select(
        USER,
        "factors",
        F.array_repeat(F.lit(0).cast("long"), length).alias("item_ids"),
        F.array_repeat(F.lit(_EMPTY_SLOT).cast("float"), length).alias("scores"),
    )
    if block_count <= 1:
        top_k = _merge_item_block(
            active_users,
            model.user_count,
            items,
            _rated_items_by_block(rated, items),
            length,
        )
    else:
        with StagingDirectory(get_scratch_dir(spark)) as staging:

            def write_and_reload(
                df: DataFrame, name: str, *partition_cols: str
            ) -> DataFrame:
                df.write.partitionBy(*partition_cols).parquet(str(staging.path / name))
                return spark.read.schema(df.schema).parquet(str(staging.path / name))

            items = write_and_reload(
                items.hint("rebalance", "_block"), "items", "_block"
            )
            seen = write_and_reload(
                _rated_items_by_block(rated, items), "seen", "_block"
            )
            finished_dfs, active_count = [], model.user_count
            for block_id in range(block_count):
                block_dfs, observation = (
                    df.filter(F.col("_block") == block_id) for df in (items, seen)
                ), Observation()
                updated = _merge_item_block(
                    active_users, active_count, *block_dfs, length
                )
                updated = updated.observe(observation, F.count_if("open").alias("n"))
                # Mark all users as finished after the last block.
                updated = updated.withColumn(
                    "open", F.col("open").cast("int") * int(block_id < block_count - 1)
                )
                updated = write_and_reload(updated, f"users-{block_id}", "open")
                finished_dfs.append(
                    materialize(updated.filter("open = 0").drop("factors", "open"))
                )
                staging.discard(f"users-{block_id - 1}")
                active_users, active_count = (
                    updated.filter("open = 1").drop("open"),
                    observation.get["n"],
                )
                if not active_count:
                    break
        top_k = reduce(DataFrame.unionByName, finished_dfs)

    slots = top_k.select(
        USER, F.posexplode(F.arrays_zip("item_ids", "scores")).alias("_place", "_slot")
    )
    return slots.filter(F.col("_slot.scores") > _EMPTY_SLOT).select(
        USER,
        (F.col("_place") + 1).alias("list_position"),
        F.col("_slot.item_ids").alias(ITEM),
        F.col("_slot.scores").alias("score"),
    )


def _assign_item_blocks(
    model: FactorModel, items_per_block: int, block_count: int
) -> DataFrame:
    """Assign each item a ``_block`` number, in descending order of vector norm."""
    items = model.items.select(ITEM, "factors")
    if block_count <= 1:
        return items.withColumn("_block", F.lit(0))
    ranked = count_preceding_rows(
        items.withColumn("_shortness", -_norm(F.col("factors"))),
        [],
        ["_shortness", ITEM],
    )
    block_id = F.call_function("div", F.col(PRECEDING_COUNT), F.lit(items_per_block))
    return ranked.select(ITEM, "factors", block_id.cast("int").alias("_block"))


def _rated_items_by_block(rated: DataFrame, items: DataFrame) -> DataFrame:
    """Collect each user's rated items per block. Arrays are bounded by the block size, even for heavy users."""
    joined = join_lookup_tables(
        rated.select(USER, ITEM), {ITEM: items.select(ITEM, "_block")}, row_bytes=32
    ).dropna()
    return joined.groupBy("_block", USER).agg(F.collect_list(ITEM).alias("seen"))


def _merge_item_block(
    users: DataFrame, user_count: int, block: DataFrame, seen: DataFrame, length: int
) -> DataFrame:
    """Merge one item block into the users' top-k lists and flag the lists that lower-norm items could still improve."""
    shard_count = max(
        users.sparkSession.sparkContext.defaultParallelism,
        user_count // _USERS_PER_SHARD,
    )
    shard_id = F.pmod(F.xxhash64(USER), F.lit(shard_count))
    sharded = (
        users.join(seen.drop("_block"), USER, "left")
        .withColumn("_shard", shard_id)
        .repartition(shard_count, "_shard")
    )
    replicas = block.select(ITEM, "factors").toDF(ITEM, "vector")
    if shard_count > _COPIES_PER_TASK:
        replicas = replicas.repartition(-(-shard_count // _COPIES_PER_TASK), ITEM)
    replicas = replicas.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shard_count - 1)))
    )
    cogrouped = sharded.groupBy("_shard").cogroup(
        replicas.repartition(shard_count, "_copy").groupBy("_copy")
    )
    return cogrouped.applyInArrow(
        lambda shard, items: update_top_k(shard, items, length), _USER_LISTS_SCHEMA
    )


def _norm(vector: Column) -> Column:
    return F.sqrt(
        F.aggregate(
            vector, F.lit(0.0), lambda acc, value: acc + value.cast("double") * value
        )
    )
