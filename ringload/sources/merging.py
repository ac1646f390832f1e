"""Merge a table's batches on read into one row per key, avoiding a shuffle of a large base batch."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.operators import lookup
from ringload.operators.upsert import merge_exports, overlay_exports
from ringload.plans.spec import TableSpec
from ringload.sources.log import Batch

# Reads batches that have the same columns.
Scan = Callable[[Sequence[Batch]], DataFrame]

# Later batches are considered for a broadcast only if the base batch has at least this many times their row count.
_LARGE_BATCH_RATIO = 8


def merge_batches(batches: Sequence[Batch], scan: Scan, spec: TableSpec) -> DataFrame:
    """Merge the batches into one row per key, using one of three equivalent strategies.

    If the first batch is bucketed, the others are partitioned into the same buckets. Otherwise, if it is much larger
    than the others and they fit within the broadcast threshold, they are broadcast. If not, all batches are shuffled.
    """
    if len(batches) <= 1:
        return scan(batches)
    base, *update_batches = batches
    update_row_count = sum(batch.stored_rows for batch in update_batches)
    if base.buckets or update_row_count <= min(
        base.stored_rows // _LARGE_BATCH_RATIO,
        lookup.BROADCAST_BYTES // lookup.ROW_OVERHEAD,
    ):
        update_dfs = [
            scan(group) for group in group_batches_for_scan(update_batches, spec)
        ]
        if base.buckets or _measure_bytes(update_dfs) <= lookup.BROADCAST_BYTES:
            return overlay_exports(
                scan([base]),
                update_dfs,
                spec.primary_key,
                spec.version_by,
                base.buckets,
            )
    return merge_by_shuffle(batches, scan, spec)


def merge_by_shuffle(
    batches: Sequence[Batch], scan: Scan, spec: TableSpec
) -> DataFrame:
    """Merge the batches into one row per key, with a single aggregation over all rows that ``scan`` returns."""
    if len(batches) <= 1:
        return scan(batches)
    return merge_exports(
        [scan(group) for group in group_batches_for_scan(batches, spec)],
        spec.primary_key,
        spec.version_by,
    )


def group_batches_for_scan(
    batches: Sequence[Batch], spec: TableSpec
) -> list[list[Batch]]:
    """Group batches that can share a scan: by column set if ``version_by`` is set, otherwise one group per batch."""
    groups = defaultdict(list)
    for batch in batches:
        groups[frozenset(batch.columns) if spec.version_by else batch.name].append(
            batch
        )
    return list(groups.values())


def _measure_bytes(dfs: Sequence[DataFrame]) -> int:
    size_dfs = (df.select(lookup.estimate_row_bytes(df).alias("size")) for df in dfs)
    return reduce(DataFrame.union, size_dfs).agg(F.sum("size")).first()[0] or 0
