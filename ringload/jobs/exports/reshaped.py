"""Jobs that reshape recommendations to match their read patterns before exporting them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.times import utc_date
from ringload.jobs.common import (
    KEYSPACE,
    SCORING_VERSION_COLS,
    RECOMMENDATIONS,
    get_delivery_throttle,
    input_dataset,
    resolve_output_dir,
)
from ringload.operators.numbering import top_n_per_group, with_buckets
from ringload.operators.upsert import latest_by_key
from ringload.operators.validation import split_rejects
from ringload.plans.exports import append_export, bulk_export
from ringload.plans.spec import TableSpec
from ringload.sources.datasets import Dataset
from ringload.sources.table import KeyedTable

TOP_LISTS = TableSpec(KEYSPACE, "top_lists", ["user_id"], ["surface"])
SCORING_HISTORY = TableSpec(
    KEYSPACE,
    "scoring_history",
    ["user_id", "scored_day"],
    ["scored_at", "surface", "item_id"],
)
BUCKETED_RECS = TableSpec(
    KEYSPACE, "bucketed_recs", ["user_id", "bucket_no"], ["surface", "item_id"]
)


def export_top_lists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, length: int = 10
) -> DataFrame:
    """Export the top-N items per user and surface as one row with arrays of item IDs and reasons.

    Only an item's latest score is used. If that score is null or NaN, the item is excluded.
    """

    def build_top_lists(latest_df: DataFrame) -> DataFrame:
        scored_df = latest_df.filter(F.col("score").isNotNull() & ~F.isnan("score"))
        top_n_df = top_n_per_group(
            scored_df,
            TOP_LISTS.primary_key,
            [F.desc("score"), F.asc("item_id")],
            length,
        )
        reasons = F.coalesce("reasons", F.array()).alias("reasons")
        entry = F.struct(
            "position", F.col("item_id").cast("string").alias("item_id"), reasons
        )
        lists_df = top_n_df.groupBy(*TOP_LISTS.primary_key).agg(
            F.sort_array(F.collect_list(entry)).alias("entries"),
            F.max("score").alias("top_score"),
        )
        item_ids = F.col("entries.item_id").alias("item_ids")
        return lists_df.select(
            *TOP_LISTS.primary_key, item_ids, "entries.reasons", "top_score"
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), TOP_LISTS)
    source = (
        _get_latest_scorings(spark, data_dir, "score", "reasons")
        .transform(build_top_lists)
        .one_row_per_key()
    )
    append_export(source, table, writers=None)
    return table.read()


def export_scoring_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-export the full scoring history, partitioned by user and UTC day and clustered by timestamp.

    The timestamp is part of the key, so a recommendation's scores within the same millisecond overwrite each other.
    """

    def add_scored_day(recs_df: DataFrame) -> DataFrame:
        return recs_df.withColumn(
            "scored_day",
            utc_date(F.col("scored_at"), recs_df.schema["scored_at"].dataType),
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), SCORING_HISTORY)
    source = input_dataset(spark, data_dir, "user_recs").transform(
        add_scored_day, version="1"
    )
    bulk_export(
        source, table, get_delivery_throttle(spark), order_by=("run_id", "score")
    )
    return table.read(tokens=True).select(
        *SCORING_HISTORY.primary_key, "run_id", "score", "token"
    )


def export_bucketed_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rows_per_bucket: int = 200,
) -> DataFrame:
    """Export recommendations with a bucket number in the partition key to avoid wide partitions.

    Reading a user's buckets from 0 to ``bucket_count - 1`` returns their rows in clustering order.
    """

    def assign_buckets(scores_df: DataFrame) -> DataFrame:
        return with_buckets(
            scores_df,
            RECOMMENDATIONS.partition_key,
            RECOMMENDATIONS.clustering,
            rows_per_bucket,
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), BUCKETED_RECS)
    source = (
        _get_latest_scorings(spark, data_dir, "score")
        .transform(assign_buckets)
        .one_row_per_key()
    )
    append_export(source, table, writers=None)
    return table.read().select(
        *RECOMMENDATIONS.primary_key, "bucket_no", "bucket_count", "score"
    )


def _get_latest_scorings(spark: SparkSession, data_dir: str, *keep: str) -> Dataset:
    """Return the key and ``keep`` columns of each recommendation's latest version, with invalid rows quarantined."""
    source = input_dataset(spark, data_dir, "user_recs").screen(
        partial(split_rejects, spec=RECOMMENDATIONS)
    )
    return source.transform(
        partial(
            latest_by_key,
            key=RECOMMENDATIONS.primary_key,
            order_by=SCORING_VERSION_COLS,
            keep=keep,
        )
    )
