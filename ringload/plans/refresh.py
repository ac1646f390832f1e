"""Incrementally sync an exported table with its source, and reconcile the result."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import columns
from ringload.operators.compare import CHANGE_KIND, STALE, diff_by_key, reconcile
from ringload.operators.conform import truncate_timestamps
from ringload.operators.upsert import simulate_export
from ringload.plans.exports import append_export
from ringload.session import run_together
from ringload.sources.datasets import Dataset
from ringload.sources.outputs import write_once
from ringload.sources.scratch import materialize
from ringload.sources.storage import StoragePath
from ringload.sources.table import KeyedTable


def export_delta(
    old_df: DataFrame,
    new_df: DataFrame,
    table: KeyedTable,
    stale_keys_path: StoragePath,
    *,
    name: str,
    compared: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert the rows of ``new_df`` that are missing from ``old_df`` or differ in the ``compared`` columns.

    An upsert never deletes rows, so keys found only in ``old_df`` are written to ``stale_keys_path``
    for downstream deletion. Returns the diff produced by ``diff_by_key``.
    """
    spec = table.spec
    key_cols = columns(table.spec.primary_key)
    baseline_df = simulate_export(old_df, spec, order_by, keep=compared)
    delta_df = materialize(
        diff_by_key(
            baseline_df,
            simulate_export(new_df, spec, order_by),
            spec.primary_key,
            compared,
        )
    )
    is_stale = F.col(CHANGE_KIND) == STALE
    upserts = Dataset.of(
        delta_df.filter(~is_stale)
        .select(*key_cols, "new.*")
        .select(*columns(new_df.columns)),
        name,
    )
    run_together(
        table.spark,
        lambda: append_export(
            upserts.loadable().one_row_per_key(), table, writers=None
        ),
        lambda: write_once(
            delta_df.filter(is_stale).select(*key_cols), stale_keys_path
        ),
    )
    return delta_df


def verify_export(
    source_df: DataFrame,
    table: KeyedTable,
    compared: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Reconcile the table against the expected result of exporting the source, and return the mismatched keys."""
    key = table.spec.primary_key
    expected_df = truncate_timestamps(
        simulate_export(source_df, table.spec, order_by, keep=compared)
    )
    return reconcile(
        expected_df, table.read().select(*columns(expected_df.columns)), key, compared
    )
