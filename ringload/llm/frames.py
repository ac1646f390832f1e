"""DataFrame helpers shared by the operators: reading inputs, document ids and intermediate tables."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.session import changed_settings
from ringload.sources.buckets import read_buckets, write_buckets
from ringload.sources.scratch import materialize, new_scratch_path, get_scratch_dir
from ringload.sources.storage import StagingDirectory, StoragePath

# If set, corpus tables are repartitioned into this many partitions on read. Useful for tables with one row group.
INPUT_PARTITIONS_SETTING = "spark.ringload.input_partitions"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default limit on the number of buckets per table.
_MAX_BUCKETS = 100_000

_active_workspace: ContextVar[Workspace | None] = ContextVar("owner", default=None)


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in one struct, so that helper columns cannot collide with the caller's."""
    return F.struct(*map(column, df.columns))


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column(name), F.lit(""))


def null_safe_id_key(name: str) -> Column:
    """Return an id column as a non-null join key, replacing nulls with the minimum long value."""
    return F.coalesce(column(name).cast("long"), F.lit(-(2**63)))


def select_text_bytes(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select ``doc_id`` and ``text`` as binary, treating null text as empty."""
    return documents.select(
        column(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).cast("binary").alias("text"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning it if the session sets ``spark.ringload.input_partitions``."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    num_partitions = spark.conf.get(INPUT_PARTITIONS_SETTING, None)
    if not num_partitions:
        return df
    key = column(df.columns[0])
    # Sort deterministically so that a retried task sees its rows in the same order.
    repartitioned = df.repartition(int(num_partitions), key)
    hashable_cols = [column(name) for name, dtype in df.dtypes if "map<" not in dtype]
    return repartitioned.sortWithinPartitions(key, F.xxhash64(*hashable_cols))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete an action's shuffle files when it completes, unless the session overrides that setting.

    Otherwise the files remain until a later garbage collection and take up several times the input size.
    """
    return changed_settings(
        spark,
        {SHUFFLE_CLEANUP_SETTING: spark.conf.get(SHUFFLE_CLEANUP_SETTING, "true")},
    )


def keep(df: DataFrame) -> DataFrame:
    """Materialize data backing a returned DataFrame: permanently, or in the active :meth:`Workspace.owning` scope."""
    if workspace := _active_workspace.get():
        return workspace.save(df)
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df)


def materialize_blocks(blocks: DataFrame, key: str) -> DataFrame:
    """Like :func:`keep`, for very large rows: write one per file, bucketed by ``key`` so joins do not shuffle them."""
    spark = blocks.sparkSession
    workspace = _active_workspace.get()
    path = workspace.folder() if workspace else new_scratch_path(spark, "table")
    num_buckets = min(get_shuffle_partitions(spark), _MAX_BUCKETS)
    write_buckets(
        blocks.write.options(maxRecordsPerFile=1, compression="zstd"),
        path,
        [key],
        num_buckets,
    )
    return read_buckets(path, blocks.schema.toNullable(), [key], num_buckets)


class Workspace:
    """Manages intermediate tables in the shared scratch directory and deletes them when the ``with`` block exits.

    Saving a table truncates its lineage, and the data survives the loss of the executors that wrote it.

    Args:
        hashes: disable Parquet dictionary encoding, which is wasted on tables that contain mostly hashes.
    """

    def __init__(self, spark: SparkSession, hashes: bool = False):
        self._spark = spark
        self._options = {"parquet.enable.dictionary": "false"} if hashes else {}
        self._tables: list[tuple[DataFrame, ExitStack]] = []
        self._folders = ExitStack()

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        with self._folders:
            self.release(*(table for table, _ in self._tables))

    def save(self, df: DataFrame, rows_per_file: int = 0) -> DataFrame:
        """Write ``df`` to Parquet and read it back. ``rows_per_file`` bounds reader memory for very large rows."""
        with ExitStack() as cleanup, _shuffle_cleanup_enabled(self._spark):
            path = str(
                cleanup.enter_context(
                    StagingDirectory(get_scratch_dir(self._spark))
                ).path
            )
            df.write.options(maxRecordsPerFile=rows_per_file, **self._options).parquet(
                path
            )
            table = self._spark.read.schema(df.schema).parquet(path)
            self._tables.append((table, cleanup.pop_all()))
        return table

    def folder(self) -> StoragePath:
        """Return an unused scratch path for a table that the caller writes itself."""
        return self._folders.enter_context(
            StagingDirectory(get_scratch_dir(self._spark))
        ).path

    @contextmanager
    def owning(self) -> Iterator[None]:
        """Take ownership of the results of operators called in this block, so they are deleted with the workspace."""
        token = _active_workspace.set(self)
        try:
            yield
        finally:
            _active_workspace.reset(token)

    def release(self, *tables: DataFrame) -> None:
        """Delete the given tables from this workspace. No later step may read them."""
        for table, cleanup in self._tables:
            if any(table is target for target in tables):
                cleanup.close()
