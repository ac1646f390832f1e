"""Read and write bucketed Parquet directories, which Spark can join on the bucket key without a shuffle.

Spark only tracks bucketing in its catalog, so each directory is temporarily registered as an external table.
Dropping that table does not delete the files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ringload.functions.columns import quoted
from ringload.sources.storage import StoragePath


def write_buckets(
    writer: DataFrameWriter,
    path: StoragePath,
    key: Sequence[str],
    buckets: int,
    sort: bool = True,
) -> None:
    """Write to a new directory. Each task writes one file per bucket it holds, sorted by key if ``sort`` is true."""
    bucketed_writer = writer.bucketBy(buckets, *key)
    with _temporary_table(path.spark) as table_name:
        (bucketed_writer.sortBy(*key) if sort else bucketed_writer).saveAsTable(
            table_name, "parquet", path=str(path)
        )


def read_buckets(
    path: StoragePath, schema: StructType, key: Sequence[str], buckets: int
) -> DataFrame:
    """Read a bucketed directory written by :func:`write_buckets`."""
    with _temporary_table(path.spark) as table_name:
        location = str(path).replace("\\", "\\\\").replace("'", "\\'")
        path.spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet OPTIONS (recursiveFileLookup true) "
            f"CLUSTERED BY ({', '.join(map(quoted, key))}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return path.spark.table(table_name)


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"ringload_buckets_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
