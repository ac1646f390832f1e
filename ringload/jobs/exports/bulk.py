"""Jobs that export full datasets to tables without reshaping them."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ringload.jobs.common import (
    CATALOG,
    KEYSPACE,
    EDIT_VERSION_COLS,
    SCORING_VERSION_COLS,
    RECOMMENDATIONS,
    get_delivery_throttle,
    input_dataset,
    resolve_output_dir,
)
from ringload.operators.conform import encode_structs
from ringload.plans.exports import bulk_export
from ringload.plans.fanout import append_to_tables
from ringload.plans.manifest import read_manifest
from ringload.plans.spec import TableSpec
from ringload.sources.delivery import Throttle
from ringload.sources.table import KeyedTable

RECS_BY_SURFACE = TableSpec(
    KEYSPACE, "recs_by_surface", ["user_id", "surface"], ["item_id"]
)
RECS_BY_USER = replace(RECOMMENDATIONS, name="recs_by_user")
RECS_BY_ITEM = TableSpec(KEYSPACE, "recs_by_item", ["item_id"], ["user_id"])
ORDER_LINES = TableSpec(KEYSPACE, "order_lines", ["l_orderkey"], ["l_linenumber"])
SESSIONS = TableSpec(KEYSPACE, "sessions", ["blob_id"])

# The sessions table serves live traffic during the load, so throttle to a tenth of the default rate.
SESSION_THROTTLE = Throttle(mbits_per_second=200, buffer_bytes=64 * 2**20)


def export_recommendations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-export the latest version of each recommendation and return the table with its tokens.

    The table is partitioned by user so that a page can be served with a single read.
    """
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), RECOMMENDATIONS)
    bulk_export(
        input_dataset(spark, data_dir, "user_recs"),
        table,
        get_delivery_throttle(spark),
        order_by=SCORING_VERSION_COLS,
    )
    return table.read(tokens=True)


def export_recommendations_by_surface(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-export recommendations partitioned by user and surface to keep partitions small."""
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), RECS_BY_SURFACE)
    bulk_export(
        input_dataset(spark, data_dir, "user_recs"),
        table,
        get_delivery_throttle(spark),
        order_by=SCORING_VERSION_COLS,
    )
    return table.read(tokens=True).select(
        *RECS_BY_SURFACE.primary_key, "run_id", "score", "token"
    )


def export_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-export the latest edit of each catalog entry, with the packaging struct serialized as JSON."""
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), CATALOG)
    source = input_dataset(spark, data_dir, "item_catalog").transform(
        encode_structs, version="1"
    )
    bulk_export(source, table, get_delivery_throttle(spark), order_by=EDIT_VERSION_COLS)
    output_cols = [
        "edit_id",
        "title",
        "tags",
        "category_paths",
        "price",
        "listed",
        "released",
        "thumb",
        "updated_at",
    ]
    return table.read(tokens=True).select(*CATALOG.primary_key, *output_cols, "token")


def export_by_user_and_by_item(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export recommendations to by-user and by-item lookup tables, and return the by-item table.

    Each table has its own export marker and quarantine. Rows with a null surface are valid in the by-item table.
    """
    warehouse_dir = resolve_output_dir(spark, out_dir)
    source = input_dataset(spark, data_dir, "user_recs")
    user_table, item_table = (
        KeyedTable(spark, warehouse_dir, spec) for spec in (RECS_BY_USER, RECS_BY_ITEM)
    )
    append_to_tables(
        source,
        [user_table, item_table],
        writers=None,
        order_by=("scored_at", "surface", "run_id", "score"),
    )
    return item_table.read().select("item_id", "user_id", "surface", "run_id", "score")


def export_order_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, ranges: int = 4
) -> DataFrame:
    """Write order lines as sorted runs and return the manifest collected during the write."""
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), ORDER_LINES)
    source = input_dataset(spark, data_dir, "lineitem")
    bulk_export(source, table, throttle=None, ranges=ranges, manifest=True)
    return read_manifest(table, table.exports()[source.name], ranges)


def export_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    throttle: Throttle = SESSION_THROTTLE,
) -> DataFrame:
    """Stage sessions as eight sorted runs, deliver them sequentially at a throttled rate, and return the table."""
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), SESSIONS)
    bulk_export(
        input_dataset(spark, data_dir, "session_blobs"), table, throttle, ranges=8
    )
    return table.read()
