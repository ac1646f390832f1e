"""Jobs that measure and estimate dataset, table and partition sizes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.jobs.common import (
    CATALOG,
    KEYSPACE,
    SCORING_VERSION_COLS,
    RECOMMENDATIONS,
    input_path,
    read_input,
)
from ringload.operators.backlog import export_backlog
from ringload.operators.estimates import (
    estimate_table_size,
    find_heavy_hitters,
    partition_size_quantiles,
)
from ringload.operators.layout import size_columns
from ringload.operators.profiling import compare_candidate_keys, find_largest_partitions
from ringload.operators.upsert import simulate_export
from ringload.plans.spec import TableSpec
from ringload.sources.datasets import dataset_size
from ringload.sources.local import create_local_dataframe

LARGE_INPUTS = ("user_recs", "item_ratings", "item_catalog", "feedback_messages")
RATINGS_BY_ITEM = TableSpec(KEYSPACE, "ratings_by_item", ["item_id"], ["user_id"])
PLANNED_TABLES = {
    "user_recs": RECOMMENDATIONS,
    "item_ratings": RATINGS_BY_ITEM,
    "item_catalog": CATALOG,
}
QUANTILES = (0.5, 0.75, 0.9, 0.99, 0.999, 1.0)

# Candidate primary keys for recommendations, as (partition key, clustering columns).
KEY_CANDIDATES = {
    "user": (["user_id"], ["item_id"]),
    "user_surface": (["user_id"], ["surface", "item_id"]),
    "composite": (["user_id", "surface"], ["item_id"]),
    "item": (["item_id"], ["user_id"]),
    "run": (["run_id"], ["user_id", "surface", "item_id"]),
}


def measure_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each large input's size on disk and the number of sorted runs a bulk export would write."""
    sizes = [
        (name, dataset_size(spark, input_path(data_dir, name))) for name in LARGE_INPUTS
    ]
    sizes_df = create_local_dataframe(
        spark, sizes, "dataset string, size_bytes long"
    ).withColumns(size_columns("size_bytes"))
    return sizes_df.withColumn(
        "write_partitions", F.col("write_partitions").cast("int")
    )


def plan_backlog(
    spark: SparkSession, data_dir: str, root: str = "/results"
) -> DataFrame:
    """Return each result directory's size and whether its export is pending, based on the storage listing."""
    return export_backlog(read_input(spark, data_dir, "storage_listing"), root)


def compare_recommendation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare candidate primary keys by the rows they would lose and the partitions they would create."""
    candidates = {
        name: TableSpec(KEYSPACE, name, *key) for name, key in KEY_CANDIDATES.items()
    }
    return compare_candidate_keys(read_input(spark, data_dir, "user_recs"), candidates)


def widest_user_partitions(
    spark: SparkSession, data_dir: str, top_n: int = 100
) -> DataFrame:
    """Find the users whose recommendations would form the largest partitions, with their share of the table."""
    simulated_df = simulate_export(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS, SCORING_VERSION_COLS
    )
    return find_largest_partitions(simulated_df, RECOMMENDATIONS, top_n)


def estimate_table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the partition and row counts of each dataset's target table, in a single pass per dataset."""
    estimates = (
        estimate_table_size(read_input(spark, data_dir, name), spec).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name, spec in PLANNED_TABLES.items()
    )
    return reduce(DataFrame.unionByName, estimates)


def user_partition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the recommendation count per user partition, from the median to the maximum."""
    return partition_size_quantiles(
        read_input(spark, data_dir, "user_recs"), RECOMMENDATIONS, QUANTILES
    )


def hot_recommendation_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the users, items and runs that would each receive at least ``min_share`` of writes as a partition key."""
    return find_heavy_hitters(
        read_input(spark, data_dir, "user_recs"),
        ["user_id", "item_id", "run_id"],
        min_share,
    )
