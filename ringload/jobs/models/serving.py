"""Jobs that build serving feeds from stored recommendations and evaluate their ranking quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.jobs.common import (
    KEYSPACE,
    EDIT_VERSION_COLS,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.models.feeds import build_feeds
from ringload.models.ranking import compute_ranking_metrics
from ringload.models.training import ITEM, RATING, USER
from ringload.operators.upsert import latest_by_key
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.sources.table import KeyedTable

FEEDS = TableSpec(KEYSPACE, "feeds", [USER], ["list_position"])
# Inclusive range of ratings treated as positive feedback.
POSITIVE_RATINGS = (4, 5)


def export_serving_feeds(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, length: int = 10
) -> DataFrame:
    """Export a ready-to-serve feed for every user, including each item's title and price.

    Feeds contain only listed items the user has not rated: recommendations first, backfilled with the most-rated items.
    """

    def build_serving_feeds(recs_df: DataFrame) -> DataFrame:
        edits_df = read_input(spark, data_dir, "item_catalog").select(
            ITEM, *EDIT_VERSION_COLS, "listed", "title", "price"
        )
        catalog_df = latest_by_key(
            edits_df.dropna(subset=ITEM), [ITEM], EDIT_VERSION_COLS
        )
        scores_df = recs_df.select(USER, ITEM, "score").dropna(subset=[USER, ITEM])
        return build_feeds(
            users=read_input(spark, data_dir, "user_profiles")
            .select(USER)
            .dropna()
            .union(scores_df.select(USER)),
            scores=scores_df.filter(F.abs("score") < float("inf")),
            rated=read_input(spark, data_dir, "item_ratings")
            .select(USER, ITEM)
            .dropna(),
            offered=catalog_df.filter("listed").select(ITEM, "title", "price"),
            length=length,
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), FEEDS)
    source = input_dataset(spark, data_dir, "user_recs").transform(build_serving_feeds)
    append_export(source.loadable().one_row_per_key(), table, writers=None)
    return table.read()


def judge_training_runs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Compute mean precision, recall and NDCG at ``k`` per training run, using later positive ratings as ground truth.

    Only lists whose user gave a later positive rating count toward the means, which help choose the run to serve.
    """
    list_key = ["run_id", USER, "surface"]
    scores_df = (
        read_input(spark, data_dir, "user_recs")
        .select(*list_key, ITEM, "score", "scored_at")
        .dropna()
    )
    positive_ratings_df = read_input(spark, data_dir, "item_ratings").filter(
        F.col(RATING).between(*POSITIVE_RATINGS)
    )
    likes_df = positive_ratings_df.select(
        USER, ITEM, F.col("rated_at").alias("liked_at")
    ).dropna()
    mean_metrics = (
        F.avg(metric).alias(f"{metric}_at_{k}")
        for metric in ("precision", "recall", "ndcg")
    )
    grouped_by_run = compute_ranking_metrics(scores_df, likes_df, list_key, k).groupBy(
        "run_id"
    )
    return grouped_by_run.agg(
        F.count("*").alias("list_count"),
        F.count("ndcg").alias("judged_lists"),
        *mean_metrics,
    )
