"""Idempotent exports of a dataset to a keyed table.

Bulk and append exports follow the same steps: acquire the table lock, skip if the dataset's success
marker exists, validate the schema, create the table if needed, quarantine invalid rows, deduplicate
by primary key, write, commit the batch, and write the marker last. They differ in how the rows are
written.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame

from ringload.operators.census import EVEN_KEYS, KeyCensus, take_census
from ringload.operators.layout import (
    MIB,
    SESSION_WRITERS,
    partitions_for_size,
    repartition_for_writers,
    repartition_into_buckets,
    sort_by_token,
    task_count,
    tasks_for_size,
    resolve_writer_count,
)
from ringload.plans.attempt import ExportAttempt
from ringload.plans.manifest import with_manifest_stats
from ringload.plans.winners import deduplicate_by_hash, deduplicate_by_token
from ringload.session import run_together
from ringload.sources.datasets import Dataset
from ringload.sources.delivery import Throttle
from ringload.sources.listing import stored_bytes
from ringload.sources.log import Batch
from ringload.sources.receipts import ReceiptStore
from ringload.sources.scratch import get_scratch_dir
from ringload.sources.storage import StoragePath
from ringload.sources.table import KeyedTable

logger = logging.getLogger(__name__)

_MIN_FILE_BYTES = 16 * MIB


@dataclass(frozen=True)
class ExportResult:
    """The outcome of one export call. A skipped export writes nothing and has no batch.

    Attributes:
        writers: the number of writer tasks used by an append.
        throttle: the rate limits applied to a bulk export's delivery.
        built: the token ranges whose runs this call wrote; a resumed export omits those already delivered.
        sent: the token ranges whose runs this call delivered.
    """

    batch: Batch | None = None
    created_table: bool = False
    built: Sequence[int] = ()
    sent: Sequence[int] = ()
    writers: int | None = None
    throttle: Throttle | None = None

    @property
    def skipped(self) -> bool:
        return self.batch is None

    @property
    def accepted_rows(self) -> int:
        """The number of input rows that passed validation, including duplicates."""
        return self.batch.accepted_rows if self.batch else 0


def bulk_export(
    source: Dataset,
    table: KeyedTable,
    throttle: Throttle | Literal["session"] | None = "session",
    *,
    order_by: Sequence[str] = (),
    ranges: int | None = None,
    quarantine: bool = True,
    census: KeyCensus | None = None,
    manifest: bool = False,
    verify: bool = False,
    staging: str | StoragePath | None = None,
    written_at: datetime | None = None,
) -> ExportResult:
    """Bulk load a table from sorted runs, optimized for throughput: one scan, one shuffle, one sort and one write.

    The runs are built in parallel in a staging directory and then delivered in token order, subject to the
    throttle. If the export is interrupted, the next call builds and delivers only the undelivered runs,
    provided that the source fingerprint is unchanged.

    Args:
        throttle: rate limits for the delivery. By default they must be set in the session config (see
            :meth:`Throttle.from_settings`). If None, the runs are written directly to the table.
        order_by: the columns that rank rows with the same key; remaining columns break ties in schema order.
        ranges: the number of token ranges; defaults to one per 256 MiB of stored input. Required for a
            DataFrame source, whose size is unknown.
        quarantine: store rejected rows with their reject reason. If false, any rejected row fails the export.
        census: key skew statistics, used to split large partitions across tasks: ``EVEN_KEYS``, or the result of
            :func:`take_census` on this or a similar dataset. If omitted, they are computed with an extra scan of
            the key columns, unless the input is under 32 MiB and so fits in a single task.
        manifest: collect per-range statistics while the runs are written (see :func:`read_manifest`).
        verify: compare each delivered file with its staged copy, and record the result in the run's receipt.
        staging: the directory where runs are built; defaults to a location in ``spark.checkpoint.dir``.
        written_at: the write timestamp used for the table's TTL; defaults to now.
    """
    if not ranges and source.location is None:
        raise ValueError(
            f"the size of {source.name} is unknown, so its export needs ranges"
        )
    if verify and not (throttle and table.keeps_files):
        raise ValueError("only runs that are delivered as files can be verified")
    limits = Throttle.from_settings(table.spark) if throttle == "session" else throttle
    spark, spec = table.spark, table.stored_spec

    def write(attempt: ExportAttempt) -> None:
        size_bytes = None if source.location is None else stored_bytes(source.location)
        num_ranges = ranges or partitions_for_size(size_bytes)
        min_tasks = (
            ranges
            if size_bytes is None
            else max(partitions_for_size(size_bytes), tasks_for_size(size_bytes))
        )
        num_tasks = task_count(spark, num_ranges, min_tasks)
        fits_single_task = size_bytes is not None and min_tasks == 1
        key_stats = census or (
            EVEN_KEYS
            if fits_single_task
            else take_census(attempt.rows, spec, num_tasks)
        )

        def build_runs(first_range: int) -> DataFrame:
            deduped_df = deduplicate_by_token(
                attempt.rows,
                spec,
                order_by,
                num_ranges,
                num_tasks,
                key_stats,
                first_range,
            )
            return sort_by_token(
                with_manifest_stats(deduped_df, spec) if manifest else deduped_df, spec
            )

        if limits is None:
            attempt.planned_write(build_runs(0), ranges=num_ranges)()
            return
        input_signature = [
            source.name,
            attempt.fingerprint or attempt.name,
            attempt.schema.json(),
        ]
        receipts = ReceiptStore(
            table.path,
            attempt.name,
            num_ranges,
            [*input_signature, order_by, manifest, verify],
        )
        rows_per_file = (
            math.ceil(key_stats.rows * _target_file_bytes(limits) / size_bytes)
            if size_bytes
            else 0
        )
        staging_dir = StoragePath(spark, staging) if staging else get_scratch_dir(spark)
        attempt.stage_and_deliver(
            build_runs(receipts.next_range),
            limits,
            receipts,
            staging_dir,
            rows_per_file,
            verify,
        )

    result = _export(
        source, table, quarantine, write, written_at, staged=limits is not None
    )
    return result if result.skipped else replace(result, throttle=limits)


def append_export(
    source: Dataset,
    table: KeyedTable,
    *,
    writers: int | None = SESSION_WRITERS,
    order_by: Sequence[str] = (),
    quarantine: bool = True,
    buckets: int | None = None,
    written_at: datetime | None = None,
) -> ExportResult:
    """Upsert a dataset with a fixed number of writers, limiting the load on a live table.

    Existing rows and columns that are absent from the dataset are left unchanged. If the export is interrupted with
    only the success marker left to write, the next call reuses the files, provided that the source fingerprint and
    the options that affect the output are unchanged.

    Args:
        writers: the number of concurrent write tasks; defaults to ``spark.cassandra.write.cores``, or ten if unset.
            None leaves parallelism to Spark and avoids a shuffle.
        order_by: the columns that rank rows with the same key; remaining columns break ties in schema order.
        quarantine: store rejected rows with their reject reason. If false, any rejected row fails the export.
        buckets: the number of buckets to hash the primary key into, with one writer per bucket. Set this on a
            table's large initial export so that later exports of any size merge into it without shuffling it.
        written_at: the write timestamp used for the table's TTL; defaults to now.
    """
    if buckets and not table.keeps_files:
        raise ValueError("a cluster has no buckets")
    num_writers = buckets or (
        None if writers is None else resolve_writer_count(table.spark, writers)
    )

    def write(attempt: ExportAttempt) -> None:
        if attempt.take_over([list(order_by), quarantine, buckets, num_writers]):
            return
        spec, df = table.stored_spec, attempt.rows
        deduped_df = (
            df
            if source.reduced_from
            else deduplicate_by_hash(df, spec, order_by, source.unique)
        )
        if buckets:
            deduped_df = repartition_into_buckets(deduped_df, spec.primary_key, buckets)
        elif num_writers:
            deduped_df = repartition_for_writers(deduped_df, num_writers)
        attempt.planned_write(deduped_df, buckets=buckets)()

    result = _export(
        source, table, quarantine, write, written_at, reusable=table.keeps_files
    )
    return result if result.skipped else replace(result, writers=num_writers)


def _target_file_bytes(limits: Throttle) -> int:
    """Return the target size for staged files. Files that fit in a sender's buffer can be batched into one job."""
    return max(limits.share(limits.senders).buffer_bytes // 2, _MIN_FILE_BYTES)


def _export(
    source: Dataset,
    table: KeyedTable,
    quarantine: bool,
    write: Callable[[ExportAttempt], None],
    written_at: datetime | None,
    staged: bool = False,
    reusable: bool = False,
) -> ExportResult:
    with table.turn():
        if table.is_exported(source.name) or (source.marker and source.marker.exists()):
            logger.info("%s is in %s already", source.name, table.spec.qualified_name)
            return ExportResult()
        attempt = ExportAttempt(source, table, quarantine, staged, reusable=reusable)
        created_table = table.define(attempt.schema)
        run_together(
            table.spark, lambda: write(attempt), attempt.write_screened_rejects
        )
        return ExportResult(
            attempt.commit(written_at), created_table, attempt.built, attempt.sent
        )
