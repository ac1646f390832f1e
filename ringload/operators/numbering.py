"""Row numbering within groups that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import column, columns
from ringload.sources.scratch import materialize

PRECEDING_COUNT = "earlier"
GROUP_TOTAL = "group_total"

_SLICE, _COUNTED = "_slice", "_counted"


def count_preceding_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    counted: Column | None = None,
    group_aggs: Mapping[str, tuple[Callable[[Column], Column], Column]] | None = None,
) -> DataFrame:
    """Add ``earlier`` (the number of preceding rows in the group) and ``group_total`` (the group's row count).

    A window over the group would send a skewed group to a single task. Instead, the rows are range
    partitioned by (group_by, order_by) into evenly sized slices. One window counts within each slice, and
    a second, over one summary row per slice and group, adds the offset from the preceding slices.

    Args:
        order_by: sort columns, which must be unique within a group; ascending, nulls first.
        counted: count only rows that match this condition.
        group_aggs: additional output columns, each mapped to an aggregate function and the expression to
            aggregate over the whole group. The function must support re-aggregation, like min, max or sum.
    """
    group_aggs = group_aggs or {}
    increment = F.lit(1) if counted is None else F.when(counted, 1).otherwise(0)
    partitioned_df = df.repartitionByRange(*columns(group_by), *columns(order_by))
    tagged_df = partitioned_df.withColumns(
        {_SLICE: F.spark_partition_id(), _COUNTED: increment}
    )
    # Range boundaries are sampled, so materialize to give both consumers below the same slices.
    observation = Observation()
    sliced_df = materialize(tagged_df.observe(observation, F.max(_SLICE).alias("last")))
    num_slices = (observation.get["last"] or 0) + 1

    slice_keys = [_SLICE, *group_by]
    partial_aggs = (
        agg_fn(expr).alias(name) for name, (agg_fn, expr) in group_aggs.items()
    )
    summary_df = sliced_df.groupBy(*columns(slice_keys)).agg(
        F.sum(_COUNTED).alias(_COUNTED), *partial_aggs
    )
    group_window = Window.partitionBy(*columns(group_by))
    offsets_df = summary_df.select(
        *(column(name).alias(f"_key_{i}") for i, name in enumerate(slice_keys)),
        (F.sum(_COUNTED).over(group_window.orderBy(_SLICE)) - F.col(_COUNTED)).alias(
            "_before"
        ),
        F.sum(_COUNTED).over(group_window).alias(GROUP_TOTAL),
        *(
            agg_fn(F.col(name)).over(group_window).alias(name)
            for name, (agg_fn, _) in group_aggs.items()
        ),
    )

    # Co-partition both sides by slice, so the join and the window share one balanced partitioning.
    group_conditions = [
        column(name).eqNullSafe(F.col(f"_key_{i}"))
        for i, name in enumerate(group_by, 1)
    ]
    joined_df = sliced_df.repartitionById(num_slices, _SLICE).join(
        offsets_df.repartitionById(num_slices, "_key_0"),
        [F.col(_SLICE) == F.col("_key_0"), *group_conditions],
    )
    slice_window = (
        Window.partitionBy(*columns(slice_keys))
        .orderBy(*columns(order_by))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_count = (
        F.col("_before") + F.sum(_COUNTED).over(slice_window) - F.col(_COUNTED)
    )
    return joined_df.select(
        *columns(df.columns),
        preceding_count.alias(PRECEDING_COUNT),
        GROUP_TOTAL,
        *group_aggs,
    )


def with_buckets(
    df: DataFrame,
    partition_key: Sequence[str],
    clustering_key: Sequence[str],
    bucket_size: int,
) -> DataFrame:
    """Split each partition, in clustering order, into buckets of ``bucket_size`` rows; only the last may be smaller.

    Adds a zero-based ``bucket_no`` and the partition's ``bucket_count``. Requires one row per primary key.
    """
    numbered_df = count_preceding_rows(df, partition_key, clustering_key)
    bucket_no = F.call_function("div", F.col(PRECEDING_COUNT), F.lit(bucket_size))
    bucket_count = F.call_function(
        "div", F.col(GROUP_TOTAL) + (bucket_size - 1), F.lit(bucket_size)
    )
    return numbered_df.select(
        *columns(df.columns),
        bucket_no.cast("int").alias("bucket_no"),
        bucket_count.cast("int").alias("bucket_count"),
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their one-based ``position``.

    Spark applies the limit in each task before the shuffle, so skewed groups are reduced map-side.
    """
    position = F.row_number().over(
        Window.partitionBy(*columns(group_by)).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(F.col("position") <= n)
