"""Two strategies for deduplicating by primary key: hash-based (unordered) and token-based (in storage order).

Both expect stored column names, and pass rejected rows through if the input has a reject reason column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.tokens import RANGE_ID, TOKEN, token_range, with_token
from ringload.operators.census import KeyCensus
from ringload.operators.layout import SLICE, repartition_by_token
from ringload.operators.routing import (
    truncate_accepted_timestamps,
    is_rejected,
    deduplicate_accepted,
)
from ringload.operators.upsert import INPUT_ROWS
from ringload.plans.spec import TableSpec
from ringload.sources.names import stored_name


def deduplicate_by_hash(
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    unique: bool = False,
    within: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Return one row per key with its ``_input_rows`` count, using map-side aggregation and a single shuffle.

    Timestamps in keys are compared at storage precision; those in values are compared before truncation.

    Args:
        unique: the input has no duplicate keys, so no shuffle is needed.
        within: additional grouping columns; each group is deduplicated independently.
        in_place: the input is already partitioned by a subset of the key columns, so no shuffle is needed.
    """
    keyed_df = truncate_accepted_timestamps(df, spec.primary_key)
    if unique:
        return _truncate_value_timestamps(
            keyed_df.withColumn(INPUT_ROWS, F.lit(1).cast("long")), spec
        )
    deduped_df = deduplicate_accepted(
        keyed_df,
        [*within, *spec.primary_key],
        _ordering_columns(spec, order_by),
        in_place,
    )
    return _truncate_value_timestamps(deduped_df, spec)


def deduplicate_by_token(
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str],
    ranges: int,
    num_tasks: int,
    census: KeyCensus,
    first_range: int = 0,
) -> DataFrame:
    """Return one row per key with its ``token``, partitioned by :func:`repartition_by_token`, from ``first_range`` on.

    A single shuffle and sort both co-locates duplicates and puts the rows in storage order. An extra shuffle to
    deduplicate first is added only if ``census`` reports a key with too many duplicates for one task.
    """
    keyed_df = with_token(
        truncate_accepted_timestamps(df, spec.primary_key), spec.partition_key
    )
    if first_range:
        keyed_df = keyed_df.filter(
            is_rejected(keyed_df) | (token_range(F.col(TOKEN), ranges) >= first_range)
        )
    key_cols = [TOKEN, *spec.primary_key]
    order_cols = _ordering_columns(spec, order_by)
    if census.repeated_key:
        deduped_df = repartition_by_token(
            deduplicate_accepted(keyed_df, key_cols, order_cols),
            spec,
            ranges,
            num_tasks,
            census,
        )
    else:
        partitioned_df = repartition_by_token(keyed_df, spec, ranges, num_tasks, census)
        deduped_df = deduplicate_accepted(
            partitioned_df, [RANGE_ID, SLICE, *key_cols], order_cols, in_place=True
        )
    return _truncate_value_timestamps(deduped_df, spec)


def _ordering_columns(spec: TableSpec, order_by: Sequence[str]) -> list[str]:
    return [*spec.version_by, *map(stored_name, order_by)]


def _truncate_value_timestamps(df: DataFrame, spec: TableSpec) -> DataFrame:
    # Version columns keep full precision until read time, because later exports are compared against them.
    excluded_cols = (*spec.primary_key, *spec.version_by)
    return truncate_accepted_timestamps(
        df, [name for name in df.columns if name not in excluded_cols]
    )
