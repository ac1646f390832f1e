"""A single attempt to export a dataset to a table as a batch."""

import hashlib
import json
import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from itertools import batched

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ringload.functions.times import to_epoch_seconds
from ringload.functions.tokens import RANGE_ID
from ringload.operators.routing import (
    REJECTS_PARTITION,
    is_rejected,
    with_reject_reason,
)
from ringload.operators.upsert import INPUT_ROWS
from ringload.operators.validation import REJECT_REASON, reject_reason, split_rejects
from ringload.plans.manifest import MANIFEST_STATS, write_manifest
from ringload.session import run_together
from ringload.sources.datasets import Dataset
from ringload.sources.delivery import Throttle, check_access, verify_runs
from ringload.sources.log import Batch, rows_folder
from ringload.sources.names import rename_columns, stored_name
from ringload.sources.receipts import ReceiptStore, ExportTotals
from ringload.sources.runs import list_runs, run_name
from ringload.sources.storage import StagingDirectory, StoragePath
from ringload.sources.table import KeyedTable

logger = logging.getLogger(__name__)


class UnloadableRowsError(ValueError):
    """Raised when an export finds unloadable rows that it cannot quarantine. The export is not committed."""

    def __init__(self, dataset_name: str, counts: dict[str, int]):
        super().__init__(f"{dataset_name} holds unloadable rows: {counts}")
        self.counts = counts


class ExportAttempt:
    """Validates a dataset against a table, then writes it to directories unique to this attempt.

    The constructor writes nothing. It raises if the schema is incompatible or, when quarantine is disabled,
    if any row is unloadable.

    Rejects stay in the same DataFrame as accepted rows and are separated by the write, so the input is scanned once.
    They need a separate pass only if the dataset does its own validation or is written directly to a cluster.

    Args:
        staged: whether the rows will be staged as runs and then delivered, which a later attempt can resume.
        name: the batch name, if this batch must follow batches that are not yet committed.
        reusable: whether the output of an earlier attempt can be reused instead of rewritten (see :meth:`take_over`).

    Attributes:
        schema: the dataset's schema.
        rows: the dataset's rows with stored column names, either tagged with ``reject_reason`` or all loadable
            (see :mod:`ringload.operators.routing`).
        fingerprint: if ``staged`` or ``reusable``, the dataset's fingerprint, taken before listing its files to read.
        built: the token ranges whose runs this attempt has written.
        sent: the token ranges whose runs this attempt has delivered.
    """

    def __init__(
        self,
        source: Dataset,
        table: KeyedTable,
        quarantine: bool,
        staged: bool = False,
        name: str | None = None,
        reusable: bool = False,
    ):
        self.name = name or table.new_batch_name()
        self.fingerprint = source.fingerprint() if staged or reusable else None
        self.rows, self._rejected = source.load()
        self.schema = source.reduced_from or self.rows.schema
        table.check(self.schema)
        if not source.reduced_from:
            self.rows = rename_columns(self.rows, stored_name)
            if not source.screened and quarantine and (staged or table.keeps_files):
                self.rows = with_reject_reason(self.rows, table.stored_spec)
            elif not source.screened:
                self.rows, self._rejected = split_rejects(self.rows, table.stored_spec)
        if self._rejected is not None and not quarantine:
            if reject_counts := dict(
                self._rejected.groupBy(REJECT_REASON).count().collect()
            ):
                raise UnloadableRowsError(source.name, reject_counts)
            self._rejected = None

        self.built: list[int] = []
        self.sent: list[int] = []
        self._source, self._table = source, table
        self._fields = [
            StructField(stored_name(field.name), field.dataType)
            for field in self.schema
        ]
        self._batch = Batch(
            self.name,
            source.name,
            [field.name for field in self._fields],
            [],
            awaits_marker=True,
        )

    def take_over(self, options: list) -> bool:
        """Reuse the files of an attempt that stopped before writing its marker, and return whether one was found.

        That attempt must have the same fingerprint and ``options``, which cover everything else that affects the output.
        """
        if self.fingerprint is None:
            return False
        source, table = self._source, self._table
        inputs_json = json.dumps(
            [
                self.fingerprint,
                self.schema.json(),
                source.screened,
                source.unique,
                options,
            ]
        )
        inputs_hash = hashlib.sha256(inputs_json.encode()).hexdigest()
        unmarked_names = table.unmarked_batches(source.name)
        self._batch = replace(self._batch, recipe=inputs_hash)
        previous_batch = next(
            (
                batch
                for batch in table.batches()
                if batch.name in unmarked_names and batch.recipe == inputs_hash
            ),
            None,
        )
        if previous_batch is None:
            return False
        totals = ExportTotals(
            previous_batch.accepted_rows, previous_batch.stored_rows, None
        )
        self._record(
            totals, folders=previous_batch.folders, buckets=previous_batch.buckets
        )
        if self._carries_rejects:
            self._copy_rejects(table.quarantine_folder(previous_batch.name))
        return True

    def planned_write(
        self,
        deduplicated_df: DataFrame,
        ranges: int | None = None,
        buckets: int | None = None,
    ) -> Callable[[], None]:
        """Return a callable that writes directly to the table: as runs for ``ranges``, in hash ``buckets``, or as is."""
        output_path = self._table.path / rows_folder(self.name)
        if self._carries_rejects and not ranges:
            deduplicated_df = deduplicated_df.withColumn(
                RANGE_ID,
                F.when(is_rejected(deduplicated_df), REJECTS_PARTITION).otherwise(0),
            )
        observed_df, observation = self._counted(deduplicated_df)

        def write() -> None:
            self._table.write_rows(observed_df, output_path, buckets)
            self._record(
                self._totals(observation),
                folders=[rows_folder(self.name)],
                ranges=ranges,
                buckets=buckets,
            )
            self._quarantine_from(output_path)
            self.built = self.sent = (
                [run.range_id for run in list_runs(output_path)] if ranges else []
            )

        return write

    def stage_and_deliver(
        self,
        runs_df: DataFrame,
        throttle: Throttle,
        receipts: ReceiptStore,
        staging_path: StoragePath,
        rows_per_file: int = 0,
        verify: bool = False,
    ) -> None:
        """Write all runs to ``staging_path``, then deliver them in ring order, deleting staged runs once delivered."""
        table = self._table
        target_path = self._table.path / rows_folder(self.name)
        observed_df, observation = self._counted(runs_df)
        with StagingDirectory(staging_path) as staging_dir:
            check_access(staging_dir.path, table.path)
            observed_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                RANGE_ID
            ).parquet(str(staging_dir.path))
            totals = receipts.whole_totals(self._totals(observation))
            staged_runs = [
                replace(run, receipt=receipts.receipt(run.range_id))
                for run in list_runs(staging_dir.path)
            ]
            self.built = [run.range_id for run in staged_runs]

            def deliver() -> None:
                for chunk in batched(staged_runs, throttle.runs_per_job):
                    # With verification enabled, a run's receipt is written only after the run is verified.
                    runs_to_send = (
                        [replace(run, receipt=None) for run in chunk]
                        if verify
                        else chunk
                    )
                    table.receive_runs(runs_to_send, target_path, throttle)
                    if verify:
                        verify_runs(chunk, target_path)
                    for run in chunk:
                        self.sent.append(run.range_id)
                        staging_dir.discard(run.folder.name)

            run_together(
                table.spark, deliver, lambda: self._quarantine_from(staging_dir.path)
            )
        previous_folders = [
            f"{rows_folder(name)}/{run_name(range_id)}"
            for range_id, name in receipts.earlier.items()
        ]
        folders = (
            [*previous_folders, rows_folder(self.name)]
            if staged_runs
            else previous_folders
        )
        self._record(
            totals,
            folders=folders,
            ranges=receipts.ranges,
            receipts=receipts.folder_name,
        )

    def write_screened_rejects(self) -> None:
        """Quarantine the rejects that were split off before the main write."""
        if self._rejected is not None:
            self._write_quarantine(self._rejected)

    def commit(self, written_at: datetime | None = None) -> Batch:
        """Commit the batch to make its data visible, then mark the dataset as exported."""
        source, table = self._source, self._table
        if self._carries_rejects:
            rejects_schema = self._carried_schema().jsonValue()
        else:
            rejects_schema = (
                None if self._rejected is None else self._rejected.schema.jsonValue()
            )
        epoch_seconds = to_epoch_seconds(written_at or datetime.now(UTC))
        replaced_batches = table.unmarked_batches(source.name)
        batch = replace(
            self._batch,
            written_at=epoch_seconds,
            rejects_schema=rejects_schema,
            replaces=replaced_batches,
        )
        table.commit(batch)
        table.mark_exported(source.name)
        table.seal(batch)
        if source.marker:
            source.marker.make_folder()
        logger.info(
            "exported %d rows of %s to %s",
            batch.stored_rows,
            source.name,
            table.spec.qualified_name,
        )
        return batch

    @property
    def _carries_rejects(self) -> bool:
        return REJECT_REASON in self.rows.columns

    def _carried_schema(self) -> StructType:
        return StructType([*self._fields, StructField(REJECT_REASON, StringType())])

    def _quarantine_from(self, output_path: StoragePath) -> None:
        """Move or copy the rejects partition of a completed write to the quarantine directory."""
        if not self._carries_rejects:
            return
        rejects_path = output_path / run_name(REJECTS_PARTITION)
        quarantine_path = self._table.quarantine_folder(self.name)
        if not rejects_path.exists():
            quarantine_path.make_folder()
        elif rejects_path.is_under(self._table.path):
            rejects_path.move_to(quarantine_path)
        else:
            self._copy_rejects(rejects_path)

    def _copy_rejects(self, rejects_path: StoragePath) -> None:
        self._write_quarantine(
            self._table.spark.read.schema(self._carried_schema()).parquet(
                str(rejects_path)
            )
        )

    def _write_quarantine(self, rejected_df: DataFrame) -> None:
        # Rejects are rare, so rebalance to avoid writing one small file per input file.
        rejected_df.hint("rebalance").write.parquet(
            str(self._table.quarantine_folder(self.name))
        )

    def _counted(self, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Observe row counts after the final shuffle, where Spark counts each task once even if it is retried."""
        observation = Observation()
        is_accepted = ~is_rejected(df)
        needs_validation = self._source.screened
        is_unloadable = (
            reject_reason(self.rows.schema, self._table.stored_spec).isNotNull()
            if needs_validation
            else F.lit(False)
        )
        observed_df = df.observe(
            observation,
            F.sum(F.when(is_accepted, F.col(INPUT_ROWS))).alias("accepted"),
            F.count_if(is_accepted).alias("stored"),
            F.count_if(is_unloadable).alias("unloadable"),
            *(
                [F.collect_list(MANIFEST_STATS).alias("stretches")]
                if MANIFEST_STATS in df.columns
                else []
            ),
        )
        return observed_df.drop(MANIFEST_STATS), observation

    def _totals(self, observation: Observation) -> ExportTotals:
        metrics = observation.get
        if metrics["unloadable"]:
            raise UnloadableRowsError(
                self._source.name, {"after screening": metrics["unloadable"]}
            )
        return ExportTotals(
            metrics["accepted"] or 0, metrics["stored"], metrics.get("stretches")
        )

    def _record(self, totals: ExportTotals, **layout) -> None:
        self._batch = replace(
            self._batch,
            accepted_rows=totals.accepted,
            stored_rows=totals.stored,
            **layout,
        )
        if totals.stretches is not None:
            write_manifest(self._table, self._batch, totals.stretches)
