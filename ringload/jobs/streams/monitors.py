"""Monitoring jobs that maintain running totals over streaming inputs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from ringload.functions.times import utc_date
from ringload.functions.tokens import RANGE_ID
from ringload.jobs.common import (
    CATALOG,
    KEYSPACE,
    RATING_VERSION_COLS,
    RATINGS,
    resolve_output_dir,
)
from ringload.jobs.streams.inputs import stream_input
from ringload.operators.validation import REJECT_REASON, ValidationResult, reject_reason
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.sources.datasets import Dataset
from ringload.sources.scratch import staged
from ringload.sources.table import KeyedTable
from ringload.streaming.files import DEFAULT_BATCH_BYTES, start_batch_query
from ringload.streaming.manifest import start_export_with_manifest
from ringload.streaming.sinks import update_running_totals
from ringload.streaming.state import first_seen, state_settings

STREAMED_RATINGS = replace(RATINGS, version_by=RATING_VERSION_COLS)
RATINGS_MANIFEST = TableSpec(KEYSPACE, "ratings_manifest", ["token_range"])
ACCEPTED_EDITS = TableSpec(KEYSPACE, "accepted_edits", ["edit_id"])
# Key columns cannot be null, so the day is also stored as a string, which is empty for edits without a timestamp.
EDIT_COUNTS = TableSpec(KEYSPACE, "edit_counts", ["verdict"], ["day_text"])
EDIT_COUNTS_SCHEMA = "verdict string, day_text string, edit_day date, edit_count bigint"


def follow_ratings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    ranges: int = 16,
) -> DataFrame:
    """Write incoming ratings partitioned by token range and return the cumulative per-range manifest."""
    output_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(spark, output_dir, STREAMED_RATINGS)
    manifest = KeyedTable(spark, output_dir, RATINGS_MANIFEST)
    ratings = stream_input(spark, data_dir, "item_ratings", batch_bytes)
    start_export_with_manifest(
        ratings, table, manifest, ranges, output_dir / "checkpoints" / table.spec.name
    ).awaitTermination()
    return manifest.read().withColumnRenamed("token_range", RANGE_ID)


def monitor_catalog_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Count incoming edits by UTC day and verdict (``accepted`` or a reject reason), and quarantine rejects.

    Edits are deduplicated by id, so redeliveries are not counted again. ``day_share`` is each verdict's fraction of
    the day's edits, which helps detect a faulty producer.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    accepted_table = KeyedTable(spark, output_dir, ACCEPTED_EDITS)
    counts_table = KeyedTable(spark, output_dir, EDIT_COUNTS)
    counts_table.define(StructType.fromDDL(EDIT_COUNTS_SCHEMA))

    def split_edits(edits: DataFrame) -> ValidationResult:
        is_rejected = F.col(REJECT_REASON).isNotNull()
        return ValidationResult(
            edits.filter(~is_rejected).select("edit_id"), edits.filter(is_rejected)
        )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        with staged(batch, spark) as edits:
            append_export(
                Dataset.of(edits, batch_name).screen(split_edits).one_row_per_key(),
                accepted_table,
                writers=None,
            )
            update_running_totals(
                _to_edit_metrics(edits),
                batch_name,
                counts_table,
                {"edit_day": F.max, "edit_count": F.sum},
            )

    stream = first_seen(
        _with_reject_reason(stream_input(spark, data_dir, "item_catalog", batch_bytes)),
        ["edit_id"],
    )
    with state_settings(spark):
        query = start_batch_query(
            stream, process_batch, output_dir / "checkpoints" / counts_table.spec.name
        )
    query.awaitTermination()
    day_share = F.col("edit_count") / F.sum("edit_count").over(
        Window.partitionBy("edit_day")
    )
    return counts_table.read().select(
        "edit_day", "verdict", "edit_count", day_share.alias("day_share")
    )


def _with_reject_reason(edits: DataFrame) -> DataFrame:
    """Add the reject reason, and null out the payload columns of accepted edits to avoid shuffling them."""
    validated = edits.withColumn(REJECT_REASON, reject_reason(edits.schema, CATALOG))
    payload_cols = [
        name for name in edits.columns if name not in ("edit_id", "updated_at")
    ]
    return validated.withColumns(
        {
            name: F.when(F.col(REJECT_REASON).isNotNull(), F.col(name))
            for name in payload_cols
        }
    )


def _to_edit_metrics(edits: DataFrame) -> DataFrame:
    day = utc_date(F.col("updated_at"), edits.schema["updated_at"].dataType)
    return edits.select(
        F.coalesce(REJECT_REASON, F.lit("accepted")).alias("verdict"),
        F.coalesce(day.cast("string"), F.lit("")).alias("day_text"),
        day.alias("edit_day"),
        F.lit(1).cast("long").alias("edit_count"),
    )
