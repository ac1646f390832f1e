"""Build display-ready feeds from each user's top eligible items, backfilled with the most popular items."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ringload.functions.columns import columns
from ringload.models.training import ITEM, USER
from ringload.operators.lookup import join_lookup_tables, estimate_row_bytes
from ringload.operators.numbering import (
    PRECEDING_COUNT,
    count_preceding_rows,
    top_n_per_group,
)
from ringload.sources.scratch import materialize

MODEL, POPULAR = "model", "popular"

_RANK = "_rank"
_ID_ROW_BYTES = 64


def build_feeds(
    users: DataFrame,
    scores: DataFrame,
    rated: DataFrame,
    offered: DataFrame,
    length: int,
) -> DataFrame:
    """Build a feed of ``length`` unrated ``offered`` items for each user, or fewer if not enough are available.

    Items scored for the user come first, ordered by their maximum score. The rest are ordered by the number of users
    who rated them. Ties go to the smaller id. Returns ``user_id``, ``list_position`` (1-based), ``item_id``, ``origin``
    (``model`` or ``popular``), ``score`` (null for popular items) and the remaining columns of ``offered``.

    Users are never cross joined with candidates. Items are ranked by popularity, and each user's available ranks
    are derived from their excluded ranks. The result is exact even for a user who has rated nearly every item.

    Args:
        users: ``user_id``. Like ``scores`` and ``rated``, it may contain duplicates but no nulls.
        scores: ``user_id``, ``item_id`` and ``score``, for a subset of these users.
        rated: ``user_id`` and ``item_id``.
        offered: one row per ``item_id``, with the columns to display.
    """
    rated = materialize(rated.select(USER, ITEM).distinct())
    popularity = rated.groupBy(ITEM).agg((-F.count("*")).alias("_obscurity"))
    ranked = count_preceding_rows(
        offered.join(popularity, ITEM, "left").fillna({"_obscurity": 0}),
        [],
        ["_obscurity", ITEM],
    )
    catalog, observation = (
        ranked.select(F.col(PRECEDING_COUNT).alias(_RANK), *columns(offered.columns)),
        Observation(),
    )
    catalog = materialize(
        catalog.observe(
            observation, F.ceil(F.avg(estimate_row_bytes(catalog))).alias("row_bytes")
        )
    )

    def map_items_to_ranks(pairs: DataFrame) -> DataFrame:
        joined = join_lookup_tables(
            pairs, {ITEM: catalog.select(ITEM, _RANK)}, _ID_ROW_BYTES
        )
        return joined.filter(F.col(_RANK).isNotNull()).drop(ITEM)

    unrated = (
        scores.groupBy(USER, ITEM)
        .agg(F.max("score").alias("score"))
        .join(rated, [USER, ITEM], "anti")
    )
    eligible = map_items_to_ranks(unrated.withColumn("_id", F.col(ITEM)))
    top_scored = materialize(
        top_n_per_group(eligible, [USER], [F.desc("score"), F.asc("_id")], length).drop(
            "_id"
        )
    )
    backfill = _find_backfill_ranks(
        users, top_scored, map_items_to_ranks(rated), length
    )
    slots = materialize(top_scored.unionByName(backfill, allowMissingColumns=True))

    feeds = join_lookup_tables(
        slots, {_RANK: catalog}, observation.get["row_bytes"] or 0
    ).filter(F.col(ITEM).isNotNull())
    origin = F.when(F.col("score").isNull(), POPULAR).otherwise(MODEL)
    item_cols = columns(name for name in offered.columns if name != ITEM)
    return feeds.select(
        USER,
        F.col("position").alias("list_position"),
        ITEM,
        origin.alias("origin"),
        "score",
        *item_cols
    )


def _find_backfill_ranks(
    users: DataFrame, top_scored: DataFrame, rated: DataFrame, length: int
) -> DataFrame:
    """Assign each unfilled feed ``position`` the next popularity rank that is neither rated nor already in the feed.

    The number of free ranks below an excluded rank equals that rank minus the number of excluded ranks before it.
    The n-th free rank (0-based) is therefore n plus the number of excluded ranks with at most n free ranks below them.
    """
    excluded = count_preceding_rows(
        top_scored.drop("score").unionByName(rated, allowMissingColumns=True),
        [USER],
        [_RANK],
    )
    excluded = excluded.select(
        USER, "position", (F.col(_RANK) - F.col(PRECEDING_COUNT)).alias("_free_below")
    )
    free_ranks = F.array(
        *(F.count_if(F.col("_free_below") <= n) + n for n in range(length))
    )
    per_user = excluded.unionByName(
        users.select(USER), allowMissingColumns=True
    ).groupBy(USER)
    # Drop users who appear in `rated` but not in `users`.
    in_users = F.bool_or(F.col("_free_below").isNull()).alias("_listed")
    per_user = per_user.agg(
        F.count("position").cast("int").alias("_filled"),
        free_ranks.alias("_free"),
        in_users,
    ).filter("_listed")
    backfill_ranks = F.slice("_free", 1, length - F.col("_filled"))
    slots = per_user.select(
        USER, "_filled", F.posexplode(backfill_ranks).alias("_n", _RANK)
    )
    return slots.select(
        USER, _RANK, (F.col("_filled") + F.col("_n") + 1).alias("position")
    )
