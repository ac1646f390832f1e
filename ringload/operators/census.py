"""Detect key skew before a bulk export: find the partitions that are too large for one task."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import columns
from ringload.functions.tokens import TOKEN, with_token
from ringload.operators.conform import truncate_timestamps
from ringload.operators.validation import filter_loadable_rows
from ringload.plans.spec import TableSpec

# Sampled keys between split points of a skewed partition. They represent half of a task's share of the rows.
_KEYS_PER_SPLIT = 32
_MIN_ROWS_PER_SPLIT = 128


@dataclass(frozen=True)
class KeyCensus:
    """Key skew statistics. They affect only load balancing, never the stored data, so stale ones are safe to use.

    Attributes:
        rows: approximate row count of the dataset; 0 if unknown.
        cuts: split points for skewed partitions, as distinct rows of token and primary key.
        repeated_key: whether any single primary key has too many rows for one task.
    """

    rows: int = 0
    cuts: pa.Table | None = None
    repeated_key: bool = False

    @property
    def cut_count(self) -> int:
        return 0 if self.cuts is None else len(self.cuts)


# For data whose partitions are all small, such as rows with unique ids.
EVEN_KEYS = KeyCensus()


def take_census(df: DataFrame, spec: TableSpec, tasks: int) -> KeyCensus:
    """Find partitions with over half a task's share of the rows, and compute split points at about that interval.

    Only the key columns are read, and about 64 keys per task are sampled and shuffled. There are at most about twice
    as many split points as tasks.
    """
    row_count = df.count()
    key_cols = columns(spec.primary_key)
    rows_per_split = max(row_count / (2 * tasks), _MIN_ROWS_PER_SPLIT)
    sample_df = filter_loadable_rows(
        df.select(*key_cols).sample(_KEYS_PER_SPLIT / rows_per_split, seed=0),
        spec.without_versions(),
    )
    row_number = F.row_number().over(Window.partitionBy(TOKEN).orderBy(*key_cols))
    ranked_df = with_token(
        truncate_timestamps(sample_df), spec.partition_key
    ).withColumn("_place", row_number)
    splits_df = (
        ranked_df.filter(F.col("_place") % _KEYS_PER_SPLIT == 0)
        .groupBy(TOKEN, *key_cols)
        .agg(F.count("*").alias("_times"))
    )
    splits = splits_df.toArrow()
    return KeyCensus(
        row_count,
        splits.drop_columns("_times"),
        any(count > 1 for count in splits["_times"].to_pylist()),
    )


def with_split_index(
    df: DataFrame, spec: TableSpec, census: KeyCensus, name: str
) -> DataFrame:
    """Add the number of split points at or before each row in storage order. Requires a ``token`` column."""
    df = df.withColumn(name, F.lit(0))
    if not census.cut_count:
        return df
    sort_cols = columns([TOKEN, *spec.primary_key])
    schema = df.select(*sort_cols).schema.toNullable()
    splits_df = df.sparkSession.createDataFrame(
        census.cuts.rename_columns(schema.names), schema
    )
    sorted_splits = F.sort_array(F.collect_list(F.struct(*sort_cols)))

    def splits_at_stride(stride: int) -> Column:
        return splits_df.agg(
            F.filter(
                sorted_splits, lambda _, index: (index + 1) % (2 * stride) == stride
            )
        ).scalar()

    # Binary search with one projection per step. Each step holds only the split points it can compare against, so a
    # task receives every split point once. Past the last split point the comparison is null.
    for power in reversed(range(census.cut_count.bit_length())):
        at_or_after_split = F.get(
            splits_at_stride(2**power), F.shiftright(name, power + 1)
        ) <= F.struct(*sort_cols)
        df = df.withColumn(
            name,
            F.when(at_or_after_split, F.col(name) + 2**power).otherwise(F.col(name)),
        )
    return df
