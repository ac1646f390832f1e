"""Micro-batch handlers that write to keyed tables.

No watermark is used, so late rows are never dropped. Each write uses the batch name as an idempotency key, so
replaying a batch neither loses nor duplicates rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from ringload.functions.columns import columns
from ringload.plans.exports import append_export
from ringload.sources.datasets import Dataset
from ringload.sources.table import KeyedTable
from ringload.streaming.files import BatchHandler

# Compact a running totals table once it has this many live batches.
_COMPACT_AT = 16


def make_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a handler that upserts each batch and quarantines rejected rows, without reading the table.

    Set ``version_by`` on the table so that the result does not depend on arrival order.
    """
    return lambda batch_df, name: append_export(
        Dataset.of(batch_df, name), table, writers=None
    )


def make_aggregate_upsert_handler(table: KeyedTable) -> BatchHandler:
    """Return a handler that upserts the updated rows of a streaming aggregation grouped by the table's key."""

    def upsert_batch(batch_df: DataFrame, name: str) -> None:
        if append_export(
            Dataset.of(batch_df, name).loadable().one_row_per_key(), table, writers=None
        ).skipped:
            # Force evaluation, because the aggregation state only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    return upsert_batch


def update_running_totals(
    metrics_df: DataFrame,
    name: str,
    totals: KeyedTable,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> None:
    """Merge a batch's metrics into a small running totals table, using aggregates such as ``{"rows": F.sum}``."""

    def merge_totals(df: DataFrame) -> DataFrame:
        if totals.batches():
            df = df.unionByName(totals.read(without=name))
        agg_exprs = (
            agg_func(metric).alias(metric) for metric, agg_func in agg_funcs.items()
        )
        return df.groupBy(*columns(totals.spec.primary_key)).agg(*agg_exprs)

    append_export(
        Dataset.of(metrics_df, name)
        .transform(merge_totals)
        .loadable()
        .one_row_per_key(),
        totals,
        writers=None,
    )
    totals.compact(_COMPACT_AT)
