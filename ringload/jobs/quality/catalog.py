"""Data quality jobs for the item catalog, which covers every column type and validation failure."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.jobs.common import (
    CATALOG,
    EDIT_VERSION_COLS,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.operators.conform import conform_columns, encode_structs
from ringload.operators.profiling import column_profile
from ringload.operators.routing import is_rejected, with_reject_reason
from ringload.operators.validation import REJECT_REASON, repair_rejects
from ringload.plans.exports import append_export
from ringload.sources.datasets import Dataset
from ringload.sources.outputs import write_once
from ringload.sources.table import KeyedTable

# Resolve conflicts by edit version rather than export order, so a repaired edit never overwrites a newer one.
VERSIONED_CATALOG = replace(
    CATALOG, name="repaired_catalog", version_by=EDIT_VERSION_COLS
)


def conform_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert catalog edits to storage-compatible types: the packaging struct to JSON, timestamps to milliseconds."""
    return conform_columns(read_input(spark, data_dir, "item_catalog"))


def profile_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and maximum sizes for each catalog column."""
    return column_profile(read_input(spark, data_dir, "item_catalog"))


def screen_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write edits partitioned by validation result, and return the reason and key size of each rejected edit."""
    edits = with_reject_reason(read_input(spark, data_dir, "item_catalog"), CATALOG)
    routed = edits.withColumn(
        "verdict", F.when(is_rejected(edits), "rejected").otherwise("accepted")
    )
    rejected = write_once(
        routed, resolve_output_dir(spark, out_dir) / "screened", "verdict"
    ).filter("verdict = 'rejected'")
    return rejected.select(
        "edit_id",
        F.octet_length("sku").alias("sku_bytes"),
        F.col(REJECT_REASON).alias("reason"),
    )


def repair_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog, then repair and load edits quarantined only for null list elements or map values.

    Edits with an invalid key stay quarantined. The ``repaired`` column flags rows recovered from quarantine.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), VERSIONED_CATALOG)
    edits = input_dataset(spark, data_dir, "item_catalog").transform(encode_structs)
    append_export(
        edits.transform(lambda df: df.withColumn("repaired", F.lit(False))),
        table,
        writers=None,
    )
    repaired = repair_rejects(table.quarantine()).withColumn("repaired", F.lit(True))
    append_export(
        Dataset.of(repaired, f"repairs of {edits.name}").loadable(), table, writers=None
    )
    return table.read().select(
        *CATALOG.primary_key, "edit_id", "tags", "category_paths", "repaired"
    )
