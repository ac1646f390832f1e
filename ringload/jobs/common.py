"""Shared job utilities: input and output paths, and specs for the main serving tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ringload.plans.spec import TableSpec
from ringload.sources.datasets import Dataset, scan_parquet
from ringload.sources.delivery import Throttle
from ringload.sources.scratch import new_scratch_path
from ringload.sources.storage import StoragePath

KEYSPACE = "serving"
WEEK_SECONDS = 7 * 86_400
# As-of timestamp for the expiry reports, in UTC.
REPORT_TIME = datetime(2025, 3, 29)

# Default bandwidth and memory limits for bulk delivery. Session settings can override them.
_DEFAULT_DELIVERY_THROTTLE = Throttle(mbits_per_second=2_000, buffer_bytes=64 * 2**20)

RECOMMENDATIONS = TableSpec(
    KEYSPACE, "user_recs", ["user_id"], ["surface", "item_id"], WEEK_SECONDS, 3_600
)
CATALOG = TableSpec(KEYSPACE, "catalog", ["sku"], ["locale"])
PROFILES = TableSpec(KEYSPACE, "profiles", ["user_id"])
RATINGS = TableSpec(KEYSPACE, "ratings", ["user_id"], ["item_id"])
RUNS = TableSpec(KEYSPACE, "runs", ["run_id"])

# Deduplication keeps the row with the highest values in these columns. The remaining columns break ties.
SCORING_VERSION_COLS = ("scored_at", "run_id", "score")
EDIT_VERSION_COLS = ("updated_at", "edit_id")
PROFILE_VERSION_COLS = ("updated_at",)
RATING_VERSION_COLS = ("rated_at", "rating")


def input_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, input_path(data_dir, name))


def input_dataset(spark: SparkSession, data_dir: str, name: str) -> Dataset:
    return Dataset.parquet(spark, input_path(data_dir, name))


def get_delivery_throttle(spark: SparkSession) -> Throttle:
    return Throttle.from_settings(spark, _DEFAULT_DELIVERY_THROTTLE)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> StoragePath:
    return StoragePath(spark, out_dir) if out_dir else new_scratch_path(spark, "job")
