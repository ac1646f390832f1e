"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ringload.sources.storage import StagingDirectory, StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_setup_lock = threading.Lock()


def get_scratch_dir(spark: SparkSession) -> StoragePath:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    spark_context = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not spark_context.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="ringload-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        if spark_context.getCheckpointDir() is None:
            spark_context.setCheckpointDir(checkpoint_dir)
    return StoragePath(spark, checkpoint_dir)


def new_scratch_path(spark: SparkSession, prefix: str) -> StoragePath:
    """Return a new, unique path in the scratch directory."""
    return get_scratch_dir(spark) / f"{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to the scratch directory as Parquet and read it back.

    This truncates the lineage, so downstream steps neither recompute the rows nor depend on the executors that
    produced them, and each step reads only the columns it needs.
    """
    spark = rows.sparkSession
    path = str(new_scratch_path(spark, "table"))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(rows: DataFrame, reader: SparkSession) -> Iterator[DataFrame]:
    """Materialize the DataFrame as :func:`materialize` does, and delete the files when the ``with`` block exits."""
    with StagingDirectory(get_scratch_dir(reader)) as staging_dir:
        rows.write.parquet(str(staging_dir.path))
        yield reader.read.schema(rows.schema).parquet(str(staging_dir.path))
