"""Repartition rows and sort them within partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.columns import any_of, column, columns
from ringload.functions.tokens import RANGE_ID, TOKEN, token_range
from ringload.operators.census import KeyCensus, take_census, with_split_index
from ringload.operators.routing import REJECTS_PARTITION, is_rejected
from ringload.plans.spec import TableSpec

MIB = 2**20
# On-disk input size per bulk export partition, and the default number of writer tasks for an append.
PARTITION_MIB = 256
DEFAULT_WRITERS = 10
# On-disk input size per sort task. Parquet expands to ten times its size or more as in-memory rows.
TASK_MIB = 16
WRITERS_SETTING = "spark.cassandra.write.cores"
# Sentinel writer count: use WRITERS_SETTING from the session, falling back to DEFAULT_WRITERS.
SESSION_WRITERS = 0
# Index of the task that a row is assigned to. It increases with the storage order.
SLICE = "_slice"
PARTITION_ID = "partition_id"


def partitions_for_size(size_bytes: int, partition_mib: int = PARTITION_MIB) -> int:
    """Return the partition count for a size, rounded down but at least one: 511 MiB gives 1, 512 MiB gives 2."""
    return max(1, size_bytes // (partition_mib * MIB))


def tasks_for_size(size_bytes: int) -> int:
    """Return the number of tasks needed to sort input of this on-disk size in memory."""
    return partitions_for_size(size_bytes, TASK_MIB)


def size_columns(size_col: str) -> dict[str, Column]:
    """``size_mib`` and ``write_partitions`` for a column of sizes, as in :func:`partitions_for_size`."""

    def size_in_units(unit_bytes: int) -> Column:
        return F.greatest(
            F.call_function("div", column(size_col), F.lit(unit_bytes)), F.lit(1)
        )

    return {
        "size_mib": size_in_units(MIB),
        "write_partitions": size_in_units(PARTITION_MIB * MIB),
    }


def repartition_by_size(
    df: DataFrame,
    size_bytes: int,
    partition_mib: int = PARTITION_MIB,
    range_col: str | None = None,
) -> DataFrame:
    """Repartition round-robin, regardless of key, into one partition per ``partition_mib`` of input.

    Args:
        range_col: range-partition each partition on this column into tasks of about 16 MiB of input, and add
            the partition number as ``partition_id``. A frequent value spans several tasks.
    """
    num_partitions = partitions_for_size(size_bytes, partition_mib)
    if range_col is None:
        return df.repartition(num_partitions)
    # Each task assigns its rows round-robin, starting at a different partition than the previous task.
    row_index = F.col(SLICE).bitwiseAND(2**33 - 1) + F.shiftright(SLICE, 33)
    assigned_df = df.withColumn(SLICE, F.monotonically_increasing_id()).withColumn(
        PARTITION_ID, (row_index % num_partitions).cast("int")
    )
    num_tasks = task_count(
        df.sparkSession, 1, max(num_partitions, tasks_for_size(size_bytes))
    )
    return assigned_df.repartitionByRange(
        num_tasks, PARTITION_ID, column(range_col), SLICE
    ).drop(SLICE)


def resolve_writer_count(spark: SparkSession, writers: int = SESSION_WRITERS) -> int:
    """Return the given writer count, falling back to the session config."""
    return writers or int(spark.conf.get(WRITERS_SETTING, str(DEFAULT_WRITERS)))


def repartition_for_writers(df: DataFrame, writers: int = SESSION_WRITERS) -> DataFrame:
    """Repartition round-robin across a fixed number of writer tasks, taken from the session config by default."""
    return df.repartition(resolve_writer_count(df.sparkSession, writers))


def repartition_into_buckets(
    df: DataFrame, key: Sequence[str], buckets: int
) -> DataFrame:
    """Repartition into one task per Spark hash bucket. Rejected rows with an all-null key are spread across buckets."""
    is_null_key = ~any_of(key_col.isNotNull() for key_col in columns(key))
    return df.repartitionById(
        buckets,
        F.when(is_null_key, F.spark_partition_id()).otherwise(F.hash(*columns(key))),
    )


def sort_partitions(
    df: DataFrame, sort_col: str | None = None, leading_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort each partition ascending, nulls first, by ``leading_cols`` then ``sort_col`` (default: the first column)."""
    return df.sortWithinPartitions(
        *columns(leading_cols), column(sort_col or df.columns[0])
    )


def task_count(spark: SparkSession, ranges: int, min_tasks: int) -> int:
    """Return the number of tasks for the token ring: ``min_tasks``, or more to use the available cores.

    If there are more tasks than ranges, the count is rounded up so that each range gets the same number.
    """
    cores = min(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    num_tasks = max(min_tasks, cores)
    return num_tasks if num_tasks < ranges else -(-num_tasks // ranges) * ranges


def repartition_by_token(
    df: DataFrame, spec: TableSpec, ranges: int, num_tasks: int, census: KeyCensus
) -> DataFrame:
    """Repartition into contiguous slices of the storage order, adding ``range_id`` and ``_slice``.

    Tokens are hashes, so equal slices of the ring hold about the same number of partitions, and a row's task is
    computed from its token. Each split point in the census adds a task, splitting a skewed partition by its clustering
    columns. Rejected rows in validated input are kept; they need no ordering and are routed by their input partition ID.
    """
    num_slices = num_tasks + census.cut_count
    rejected = is_rejected(df)
    slice_id = token_range(F.col(TOKEN), num_tasks) + F.col(SLICE)
    routing_cols = {
        SLICE: F.when(rejected, F.spark_partition_id() % num_slices).otherwise(
            slice_id
        ),
        RANGE_ID: F.when(rejected, REJECTS_PARTITION).otherwise(
            token_range(F.col(TOKEN), ranges)
        ),
    }
    return (
        with_split_index(df, spec, census, SLICE)
        .withColumns(routing_cols)
        .repartitionById(num_slices, SLICE)
    )


def sort_by_token(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Sort each task's rows by token, partition key and clustering columns, unless they are already sorted."""
    return df.sortWithinPartitions(
        RANGE_ID, SLICE, TOKEN, *columns(spec.primary_key)
    ).drop(SLICE)


def cluster_by_token(
    df: DataFrame, spec: TableSpec, ranges: int, census: KeyCensus | None = None
) -> DataFrame:
    """Repartition and sort rows that have a ``token`` into storage order, across ``ranges`` disjoint token ranges.

    If no ``census`` is given, key skew statistics are computed first.
    """
    num_tasks = task_count(df.sparkSession, ranges, ranges)
    return sort_by_token(
        repartition_by_token(
            df, spec, ranges, num_tasks, census or take_census(df, spec, num_tasks)
        ),
        spec,
    )
