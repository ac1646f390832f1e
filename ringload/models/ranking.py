"""Evaluate recommendation lists against the items their users liked afterwards."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.models.training import ITEM, USER
from ringload.operators.numbering import (
    PRECEDING_COUNT,
    GROUP_TOTAL,
    count_preceding_rows,
    top_n_per_group,
)
from ringload.sources.scratch import materialize


def compute_ranking_metrics(
    scores: DataFrame, likes: DataFrame, list_key: Sequence[str], depth: int = 10
) -> DataFrame:
    """Compute each list's ``relevant`` item count and its ``precision``, ``recall`` and ``ndcg`` at k = ``depth``.

    Each list ranks its distinct items by maximum score, with ties going to the smaller id. An item is relevant if
    the user liked it after the list's latest ``scored_at``, whether or not it is in the list. Metrics are null for
    lists with no relevant items.

    To handle skew, a user's lists are never joined with all of their likes. Both are unioned into one timeline, and
    likes are counted range by range. An account with a third of all rows therefore costs no more than the same
    number of rows spread across other accounts.

    Args:
        scores: the ``list_key`` columns (including ``user_id``), plus ``item_id``, ``score`` and ``scored_at``.
        likes: ``user_id``, ``item_id`` and ``liked_at``. Both tables may contain duplicates but no nulls.
    """
    last_scored_at = F.max("scored_at").alias("scored_at")
    items = materialize(
        scores.groupBy(*list_key, ITEM).agg(
            F.max("score").alias("score"), last_scored_at
        )
    )
    latest_likes = materialize(
        likes.groupBy(USER, ITEM).agg(F.max("liked_at").alias("liked_at"))
    )

    liked_top_k = top_n_per_group(
        items, list_key, [F.desc("score"), F.asc(ITEM)], depth
    ).join(latest_likes, [USER, ITEM])
    liked_positions = F.sort_array(
        F.collect_list(F.struct("position", "liked_at"))
    ).alias("_liked")
    lists = (
        items.groupBy(*list_key)
        .agg(last_scored_at)
        .join(
            liked_top_k.groupBy(*list_key).agg(liked_positions), list(list_key), "left"
        )
    )
    hits = F.filter("_liked", lambda like: like["liked_at"] > F.col("scored_at"))[
        "position"
    ]
    lists = lists.select(
        *list_key,
        F.col("scored_at").alias("_time"),
        F.coalesce(hits, F.array()).alias("_hits")
    )

    # On equal timestamps, likes sort before lists because their missing columns are null.
    timeline = materialize(lists).unionByName(
        latest_likes.withColumnRenamed("liked_at", "_time"), allowMissingColumns=True
    )
    is_like = F.col(ITEM).isNotNull()
    like_counts = count_preceding_rows(
        timeline, [USER], ["_time", "_hits", *list_key, ITEM], counted=is_like
    )
    relevant_count = F.col(GROUP_TOTAL) - F.col(PRECEDING_COUNT)
    dcg = F.aggregate("_hits", F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, depth + 1)))
    )
    metrics = {
        "precision": F.size("_hits") / depth,
        "recall": F.size("_hits") / relevant_count,
        "ndcg": dcg
        / F.element_at(ideal_dcgs, F.least(relevant_count, F.lit(depth)).cast("int")),
    }
    metric_cols = (
        F.when(relevant_count > 0, metric).alias(name)
        for name, metric in metrics.items()
    )
    return like_counts.filter(~is_like).select(
        *list_key, relevant_count.alias("relevant"), *metric_cols
    )
