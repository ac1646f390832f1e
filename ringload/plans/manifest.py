"""Bulk export manifests: summary statistics for each token range."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import columns
from ringload.functions.tokens import RANGE_ID, TOKEN, token_range
from ringload.operators.layout import SLICE
from ringload.operators.routing import REJECTS_PARTITION
from ringload.operators.upsert import INPUT_ROWS
from ringload.plans.spec import TableSpec
from ringload.sources.log import Batch
from ringload.sources.outputs import write_once
from ringload.sources.runs import build_export_manifest
from ringload.sources.storage import StoragePath
from ringload.sources.table import KeyedTable

MANIFEST_STATS = "_figures"

# Maps each per-range statistic to the function that aggregates its per-task values.
_STAT_AGGREGATORS = {
    "row_count": sum,
    "partition_count": sum,
    "min_token": min,
    "max_token": max,
    "overwritten_rows": sum,
}


def with_manifest_stats(deduped_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``_figures`` column with the totals for each task's slice of a range, set on the slice's last row.

    The rows are already in storage order, so no extra sort or shuffle is needed. The write collects the statistics
    as observed metrics.
    """
    slice_window = Window.partitionBy(RANGE_ID, SLICE).orderBy(
        TOKEN, *columns(spec.partition_key)
    )
    cumulative_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    key_hash = F.xxhash64(*columns(spec.partition_key))
    window_cols = {
        "_rows": F.row_number().over(slice_window),
        "_partitions": F.dense_rank().over(slice_window),
        "_inputs": F.sum(INPUT_ROWS).over(cumulative_window),
        "_first_token": F.first(TOKEN).over(cumulative_window),
        "_first_key": F.first(key_hash).over(cumulative_window),
        "_next": F.lead(RANGE_ID).over(slice_window),
    }
    totals = [
        "_rows",
        "_partitions",
        "_first_token",
        TOKEN,
        F.col("_inputs") - F.col("_rows"),
    ]
    stats = F.struct(RANGE_ID, SLICE, "_first_key", key_hash, *totals)
    is_last_row = F.col("_next").isNull() & (F.col(RANGE_ID) != REJECTS_PARTITION)
    return (
        deduped_df.withColumns(window_cols)
        .withColumn(MANIFEST_STATS, F.when(is_last_row, stats))
        .drop(*window_cols)
    )


def write_manifest(
    table: KeyedTable, batch: Batch, slice_stats: Sequence[Sequence[int]]
) -> None:
    """Aggregate the observed statistics (about one record per task) into the batch's manifest, one line per range."""
    lines = []
    for range_id, range_slices in groupby(sorted(slice_stats), lambda stats: stats[0]):
        _, _, first_keys, last_keys, *stat_values = zip(*range_slices)
        task_stats = dict(zip(_STAT_AGGREGATORS, stat_values))
        record = {
            RANGE_ID: range_id,
            **{
                name: aggregate(task_stats[name])
                for name, aggregate in _STAT_AGGREGATORS.items()
            },
        }
        # Correct for double counting when a large partition spans two adjacent tasks.
        ends, starts = zip(task_stats["max_token"], last_keys), zip(
            task_stats["min_token"][1:], first_keys[1:]
        )
        record["partition_count"] -= sum(
            end == start for end, start in zip(ends, starts)
        )
        lines.append(json.dumps(record) + "\n")
    _manifest_path(table, batch).publish("".join(lines))


def read_manifest(
    table: KeyedTable, batch: Batch, ranges: int | None = None
) -> DataFrame:
    """Return the row count, partition count, min/max token and overwritten row count of each non-empty token range.

    If the export wrote a manifest, no runs are read. Otherwise, or if ``ranges`` differs from the export's range
    count, the runs are scanned once and the result is stored alongside them.
    """
    ranges = ranges or batch.ranges
    if ranges == batch.ranges and _manifest_path(table, batch).exists():
        schema = ", ".join(
            [f"{RANGE_ID} int", *(f"{name} long" for name in _STAT_AGGREGATORS)]
        )
        return table.spark.read.schema(schema).json(str(_manifest_path(table, batch)))
    runs_df = table.scan([batch], [TOKEN, INPUT_ROWS]).withColumn(
        RANGE_ID, token_range(F.col(TOKEN), ranges)
    )
    return write_once(
        build_export_manifest(runs_df, table.stored_spec),
        _manifest_path(table, batch).parent / f"manifest-{ranges}",
    )


def _manifest_path(table: KeyedTable, batch: Batch) -> StoragePath:
    return table.path / "batches" / batch.name / "manifest.json"
