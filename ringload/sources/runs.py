"""Sorted runs: one directory of Parquet files per token range, sorted in the store's row order.

The number of tasks that write a run scales with its size. Its files form one sorted sequence when read
in part-number order, so even a single huge partition is never written by just one task.
"""

import re
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.window import Window

from ringload.functions.columns import columns
from ringload.functions.tokens import RANGE_ID, TOKEN
from ringload.operators.layout import cluster_by_token
from ringload.operators.upsert import INPUT_ROWS
from ringload.plans.spec import TableSpec
from ringload.sources.storage import StoragePath

# Spark output file names contain the writing task's number and a per-task file counter.
FILE_NUMBER_PATTERNS = (r"part-(\d+)", r"[.-]c(\d+)\.")
# Listing is I/O-bound.
_MAX_WORKERS = 8


@dataclass(frozen=True)
class SortedRun:
    """The finished files of one token range, and the path of the receipt to write once they are delivered."""

    range_id: int
    folder: StoragePath
    receipt: StoragePath | None = None

    def files(self) -> list[StoragePath]:
        """Return the run's files in write order, which is also the sort order of their rows."""
        return [
            self.folder / name
            for name in sort_by_write_order(
                file.name for file in self.folder.children()
            )
        ]


def sort_by_write_order(file_names: Iterable[str]) -> list[str]:
    """Sort the file names of a single write by task number, then by per-task file counter."""
    return sorted(
        file_names,
        key=lambda name: [
            int(re.search(pattern, name)[1]) for pattern in FILE_NUMBER_PATTERNS
        ],
    )


def run_name(range_id: int) -> str:
    """Return the name of a run's directory."""
    return f"{RANGE_ID}={range_id}"


def write_sorted_runs(
    df: DataFrame, spec: TableSpec, path: str | StoragePath, ranges: int
) -> None:
    """Write a DataFrame with a ``token`` column to a new directory, as one run per non-empty token range."""
    cluster_by_token(df, spec, ranges).write.partitionBy(RANGE_ID).parquet(str(path))


def list_runs(path: StoragePath) -> list[SortedRun]:
    """List the runs under a directory, in ring order."""
    run_folders = (
        child
        for child in path.children()
        if re.fullmatch(rf"{RANGE_ID}=\d+", child.name)
    )
    runs = [
        SortedRun(int(folder.name.partition("=")[2]), folder) for folder in run_folders
    ]
    return sorted(runs, key=lambda run: run.range_id)


def read_runs(
    spark: SparkSession, path: str | StoragePath, schema: StructType
) -> DataFrame:
    """Read all runs under a directory, including the ``range_id`` partition column."""
    return spark.read.schema(
        StructType([*schema.fields, StructField(RANGE_ID, IntegerType())])
    ).parquet(str(path))


def read_runs_in_order(runs: Sequence[SortedRun]) -> DataFrame:
    """Read one or more runs in stored order, in a single task and without a sort or shuffle.

    A single scan would order the files by size, so each file is scanned separately.
    """
    spark = runs[0].folder.spark
    schema = spark.read.parquet(str(runs[0].folder)).schema
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        files = [
            str(file)
            for run_files in pool.map(SortedRun.files, runs)
            for file in run_files
        ]
        return union_in_order(
            list(pool.map(lambda file: spark.read.schema(schema).parquet(file), files))
        ).coalesce(1)


def union_in_order(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames in order, as a balanced tree because each union re-analyses all of its inputs."""
    middle = len(dfs) // 2
    return (
        union_in_order(dfs[:middle]).union(union_in_order(dfs[middle:]))
        if middle
        else dfs[0]
    )


def file_sort_keys(file_name: Column) -> list[Column]:
    """Return the sort expressions that put a run's files in write order."""
    return [
        F.regexp_extract(file_name, pattern, 1).cast("long")
        for pattern in FILE_NUMBER_PATTERNS
    ]


def with_stored_position(
    runs_df: DataFrame, name: str = "row_position", folder_col: str = RANGE_ID
) -> DataFrame:
    """Add each row's 1-based stored position within its run to the result of :func:`read_runs`.

    Parquet provides each row's index within its file, so only the per-file row counts are shuffled, to compute
    each file's starting offset. ``folder_col`` is the column that identifies a row's run.
    """
    indexed_df = runs_df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.row_index").alias(name),
    )
    running_total = F.sum("count").over(
        Window.partitionBy(folder_col).orderBy(*file_sort_keys(F.col("_file")))
    )
    counts_df = indexed_df.groupBy(folder_col, "_file").count()
    offsets_df = counts_df.select(
        folder_col, "_file", (running_total - F.col("count") + 1).alias("_start")
    )
    # Broadcast the offsets: a shuffle join would put whole files in one task, and the driver already holds the file list.
    positioned_df = indexed_df.join(
        F.broadcast(offsets_df), [folder_col, "_file"]
    ).withColumn(name, F.col("_start") + F.col(name))
    return positioned_df.select(*columns(runs_df.columns), name)


def build_export_manifest(runs_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Summarise each token range of an export, including the number of input rows dropped by deduplication."""
    partition_stats_df = runs_df.groupBy(
        RANGE_ID, TOKEN, *columns(spec.partition_key)
    ).agg(F.count("*").alias("_keys"), F.sum(INPUT_ROWS).alias(INPUT_ROWS))
    return partition_stats_df.groupBy(RANGE_ID).agg(
        F.sum("_keys").alias("row_count"),
        F.count("*").alias("partition_count"),
        F.min(TOKEN).alias("min_token"),
        F.max(TOKEN).alias("max_token"),
        (F.sum(INPUT_ROWS) - F.sum("_keys")).alias("overwritten_rows"),
    )
