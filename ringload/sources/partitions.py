"""Read selected partitions of a stored table, pruning the token ranges that do not contain them."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ringload.functions.columns import column, columns
from ringload.functions.keys import key_length
from ringload.functions.tokens import TOKEN, token_range, with_token
from ringload.operators.conform import truncate_timestamps
from ringload.operators.lookup import join_lookup_tables
from ringload.sources.log import Batch, rows_folder
from ringload.sources.merging import merge_by_shuffle
from ringload.sources.runs import run_name
from ringload.sources.scratch import materialize
from ringload.sources.table import KeyedTable

# Up to this many tokens are pushed down to the Parquet reader, which can then skip the other pages of a sorted run.
_MAX_PUSHDOWN_TOKENS = 1000
_LOOKUP_ROW_BYTES = 128
_REQUESTED_KEYS = "_asked_keys"


def read_partitions(
    table: KeyedTable, keys_df: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return the rows of ``table.read(tokens=True, as_of=as_of)`` whose partition key appears in ``keys_df``.

    ``keys_df`` can be any size and may contain duplicates, nulls and extra columns. Keys are hashed on executors; only
    their token range IDs (and the tokens, if few enough to push down) are collected. For a bulk export, only the runs
    of those ranges are listed and read. An append has no ranges, so it is scanned in full. Rows are matched with
    :func:`join_lookup_tables` before batches are merged, so a hot partition does not end up in a single task.
    """
    if not table.keeps_files:
        raise ValueError("a cluster finds partitions by itself; filter what it reads")
    spec = table.stored_spec
    batches = table.live_batches(as_of=as_of)
    schema = table.stored_schema()
    name_pairs = zip(table.spec.partition_key, spec.partition_key)
    typed_df = keys_df.select(
        *(
            column(original).try_cast(schema[stored].dataType).alias(stored)
            for original, stored in name_pairs
        )
    )
    hashed_df = with_token(truncate_timestamps(typed_df), spec.partition_key).filter(
        F.col(TOKEN).isNotNull()
    )
    key_struct = F.struct(*columns(spec.partition_key))
    max_key_bytes = F.max(key_length(schema, spec.partition_key)).alias("_bytes")

    observation = Observation()
    range_counts = {batch.ranges for batch in batches if batch.ranges}
    range_id_aggs = (
        F.collect_set(token_range(F.col(TOKEN), count)).alias(str(count))
        for count in range_counts
    )
    lookup_df = hashed_df.groupBy(TOKEN).agg(
        F.collect_set(key_struct).alias(_REQUESTED_KEYS), max_key_bytes
    )
    lookup_df = lookup_df.observe(
        observation,
        F.count("*").alias("tokens"),
        F.max("_bytes").alias("longest"),
        *range_id_aggs,
    )
    lookup_df, metrics = materialize(lookup_df.drop("_bytes")), observation.get
    pushdown_tokens = (
        lookup_df.select(TOKEN).toArrow()[TOKEN].to_pylist()
        if metrics["tokens"] <= _MAX_PUSHDOWN_TOKENS
        else None
    )

    def scan(group: Sequence[Batch]) -> DataFrame:
        pruned = [
            (
                _prune_to_ranges(table, batch, metrics[str(batch.ranges)])
                if batch.ranges
                else batch
            )
            for batch in group
        ]
        if all(batch.ranges for batch in group):
            df = table.scan(pruned, [TOKEN])
        else:
            df = with_token(table.scan(pruned), spec.partition_key)
        df = (
            df
            if pushdown_tokens is None
            else df.filter(F.col(TOKEN).isin(pushdown_tokens))
        )
        joined_df = join_lookup_tables(
            df, {TOKEN: lookup_df}, _LOOKUP_ROW_BYTES + (metrics["longest"] or 0)
        )
        return joined_df.filter(F.array_contains(_REQUESTED_KEYS, key_struct)).drop(
            TOKEN, _REQUESTED_KEYS
        )

    return table.presented(merge_by_shuffle(batches, scan, spec), tokens=True)


def _prune_to_ranges(
    table: KeyedTable, batch: Batch, range_ids: Collection[int]
) -> Batch:
    """Restrict the batch to the runs of the given ranges, including runs delivered by earlier attempts."""
    run_names = set(map(run_name, range_ids))
    batch_folder = rows_folder(batch.name)
    folders = [
        folder for folder in batch.folders if folder.rpartition("/")[2] in run_names
    ]
    if batch_folder in batch.folders:
        folders += [
            f"{batch_folder}/{name}"
            for name in (table.path / batch_folder).existing(run_names)
        ]
    return replace(batch, folders=folders)
