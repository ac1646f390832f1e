"""Append one dataset to several tables with overlapping primary keys, using a single shared shuffle.

Rows that are duplicates under any table's primary key also match on the key columns common to all tables. Once the
dataset is bucketed by those columns, each table can deduplicate within each bucket.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, IntegralType, StringType, StructType

from ringload.functions.columns import columns
from ringload.operators.layout import SESSION_WRITERS, task_count, tasks_for_size
from ringload.operators.routing import with_reject_reason
from ringload.operators.validation import ValidationResult
from ringload.plans.exports import ExportResult, append_export
from ringload.plans.spec import TableSpec
from ringload.plans.winners import deduplicate_by_hash
from ringload.sources.buckets import read_buckets, write_buckets
from ringload.sources.datasets import Dataset
from ringload.sources.names import rename_columns, stored_name
from ringload.sources.scratch import get_scratch_dir
from ringload.sources.storage import StagingDirectory, StoragePath
from ringload.sources.table import KeyedTable

# Timestamps are truncated and floats normalized before key comparison, so equal keys could hash to different buckets.
_BUCKET_TYPES = (IntegralType, StringType, BinaryType, DateType)
# A task sorts its bucket twice: by key, and then to separate rejected rows from deduplicated rows.
_BUCKETS_PER_TASK = 2
_SAMPLES_PER_BUCKET = 64
_MAX_HOT_KEYS = 10_000


def append_to_tables(
    source: Dataset,
    tables: Sequence[KeyedTable],
    *,
    writers: int | None = SESSION_WRITERS,
    order_by: Sequence[str] = (),
) -> list[ExportResult]:
    """Run :func:`append_export` for each table in order. Each table has its own success marker and quarantine.

    If several tables are pending and their keys share a column, the dataset is staged in buckets under
    ``spark.checkpoint.dir`` for the duration of the call. This requires a file-backed dataset that is not pre-validated
    or declared unique and has no source-side marker. Any other dataset is exported separately to each table.
    """
    append = partial(append_export, writers=writers, order_by=order_by)
    pending_tables = [table for table in tables if not table.is_exported(source.name)]
    if (
        len(pending_tables) < 2
        or source.location is None
        or source.screened
        or source.unique
        or source.marker
    ):
        return [append(source, table) for table in tables]
    df = source.load().accepted
    pending_tables[0].check(df.schema)
    bucket_key = _common_key_columns(
        df.schema, [table.spec for table in pending_tables]
    )
    if not bucket_key:
        return [append(source, table) for table in tables]

    with StagingDirectory(get_scratch_dir(df.sparkSession)) as staging_dir:
        bucketed_df, hot_df = _stage_bucketed(
            rename_columns(df, stored_name),
            bucket_key,
            source.location.summary_bytes(),
            staging_dir.path,
        )

        def build_deduped_dataset(spec: TableSpec) -> Dataset:
            return Dataset(
                source.name,
                partial(_deduplicate_for_table, bucketed_df, hot_df, spec, order_by),
                reduced_from=df.schema,
            )

        return [
            append(build_deduped_dataset(table.stored_spec), table) for table in tables
        ]


def _common_key_columns(schema: StructType, specs: Sequence[TableSpec]) -> list[str]:
    bucketable_cols = (
        field.name for field in schema if isinstance(field.dataType, _BUCKET_TYPES)
    )
    return [
        stored_name(name)
        for name in bucketable_cols
        if all(name in spec.primary_key for spec in specs)
    ]


def _stage_bucketed(
    df: DataFrame, key: Sequence[str], size_bytes: int, path: StoragePath
) -> tuple[DataFrame, DataFrame | None]:
    """Stage rows in buckets under ``path``. Return the bucketed rows and the hot-key rows (None if there are none).

    A hot key would skew its bucket, so its rows are read from the input and pre-aggregated map-side before a shuffle.
    """
    spark = df.sparkSession
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(
        _BUCKETS_PER_TASK * task_count(spark, 1, tasks_for_size(size_bytes)),
        max_buckets,
    )
    hot_hashes = _find_hot_key_hashes(df, key, num_buckets)
    is_hot = F.xxhash64(*columns(key)).isin(hot_hashes)
    partitioned_df = df.filter(~is_hot).repartition(num_buckets, *columns(key))
    # Skip sorting, as each table sorts by its own key. Dictionary encoding is not worth it for short-lived files.
    write_buckets(
        partitioned_df.write.option("parquet.enable.dictionary", False),
        path,
        key,
        num_buckets,
        sort=False,
    )
    return read_buckets(path, df.schema.toNullable(), key, num_buckets), (
        df.filter(is_hot) if hot_hashes else None
    )


def _find_hot_key_hashes(df: DataFrame, key: Sequence[str], buckets: int) -> list[int]:
    """Return the hashes of keys, including null keys, estimated to have at least an average bucket's row count.

    The result only affects load balancing across tasks, never the stored data.
    """
    rows_per_bucket = max(df.count() / buckets, _SAMPLES_PER_BUCKET)
    sample_df = df.select(*columns(key)).sample(
        _SAMPLES_PER_BUCKET / rows_per_bucket, seed=0
    )
    counts_df = sample_df.groupBy(F.xxhash64(*columns(key)).alias("hash")).count()
    hot_keys_df = (
        counts_df.filter(F.col("count") >= _SAMPLES_PER_BUCKET)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return [row["hash"] for row in hot_keys_df.collect()]


def _deduplicate_for_table(
    bucketed: DataFrame, hot: DataFrame | None, spec: TableSpec, order_by: Sequence[str]
) -> ValidationResult:
    """Deduplicate by one table's primary key, keeping its rejected rows in the same DataFrame."""
    deduped_df = deduplicate_by_hash(
        with_reject_reason(bucketed, spec), spec, order_by, in_place=True
    )
    if hot is not None:
        deduped_df = deduped_df.union(
            deduplicate_by_hash(with_reject_reason(hot, spec), spec, order_by)
        )
    return ValidationResult(deduped_df, None)
