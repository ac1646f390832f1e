"""Exact streaming deduplication. There is no watermark, so one small state entry per key is kept indefinitely."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ringload.session import changed_settings

STATE_PARTITIONS_KEY = "spark.ringload.state_partitions"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup per write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session for a stateful query. Queries started in the block retain the settings.

    State has one partition per core unless ``spark.ringload.state_partitions`` is set. The partition
    count cannot change after the query first starts. Unless the session configures another provider,
    state is stored in RocksDB on executor disks rather than on the heap.
    """
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    default_partitions = str(spark.sparkContext.defaultParallelism)
    settings["spark.sql.shuffle.partitions"] = spark.conf.get(
        STATE_PARTITIONS_KEY, default_partitions
    )
    with changed_settings(spark, settings):
        yield


def first_seen(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, emitting one row per key in the micro-batch where it first appears.

    ``dropDuplicates`` alone would shuffle all duplicates of a key to one task, so each task deduplicates locally first.
    """
    key_cols = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_aliases = [*map(str, range(len(key_cols)))]
            indexed_keys = pa.table(
                [*batch.select(key_cols).columns, np.arange(len(batch))],
                [*key_aliases, "row"],
            )
            first_indices = indexed_keys.group_by(key_aliases).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].to_numpy())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
        key_cols
    )
