"""A keyed table stored as Parquet on shared storage.

Each export appends a batch of files and never modifies existing ones::

    <warehouse>/<keyspace>/<table>/
        definition.json        schema, key, retention and CQL statements, fixed by the first export
        batches/<batch>/rows/  one row per key in the export
        batches/<batch>/sealed records that the export's marker was written
        quarantine/<batch>/    the export's rejected rows and their reject reasons
        progress/              delivered runs of a bulk export, used to resume after a restart
        log/<n>/<batch>.json   commits the batch atomically
        markers/<hash>         marks a dataset as exported; delete it to re-export the dataset

An interrupted export leaves no log entry, so readers never see partial output. Batches are merged on read.
Data files use the stored column names (see :mod:`ringload.sources.names`).
"""

from __future__ import annotations

import hashlib
import json
import threading
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from ringload.functions.columns import column
from ringload.functions.times import (
    MICROS_PER_SECOND,
    to_epoch_seconds,
    from_epoch_micros,
)
from ringload.functions.tokens import RANGE_ID, TOKEN, with_token
from ringload.operators.conform import truncate_timestamps
from ringload.operators.expiry import has_ttl
from ringload.operators.validation import REJECT_REASON
from ringload.plans.spec import SchemaError, TableSpec
from ringload.plans.statements import check_schema, create_statement, insert_statement
from ringload.sources.buckets import read_buckets, write_buckets
from ringload.sources.delivery import Throttle, send_runs
from ringload.sources.log import Batch, BatchLog, rows_folder
from ringload.sources.merging import group_batches_for_scan, merge_batches
from ringload.sources.names import (
    original_name,
    rename_columns,
    stored_name,
    stored_spec,
    with_original_names,
)
from ringload.sources.runs import SortedRun
from ringload.sources.storage import StoragePath

WRITTEN_AT_COL = "_written_at"

_KEY_SPEC_FIELDS = ("partition_key", "clustering", "version_by")

_table_locks: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class TableDefinition:
    """Immutable table metadata, set by the first export."""

    spec: TableSpec
    schema: StructType
    create_statement: str
    insert_statement: str

    def to_json(self) -> str:
        return json.dumps(
            {
                **vars(self),
                "spec": asdict(self.spec),
                "schema": self.schema.jsonValue(),
            },
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        data = json.loads(text)
        return cls(
            **{
                **data,
                "spec": TableSpec(**data["spec"]),
                "schema": StructType.fromJson(data["schema"]),
            }
        )


class KeyedTable:
    """The target table for exports. Instantiating it does not write to storage."""

    keeps_files = True

    def __init__(
        self, spark: SparkSession, warehouse: str | StoragePath, spec: TableSpec
    ):
        self.spark = spark
        self.spec = spec
        self.stored_spec = stored_spec(spec)
        self.path = StoragePath(spark, warehouse) / spec.keyspace / spec.name
        self._definition: TableDefinition | None = None
        self._log = BatchLog(self.path / "log")

    @classmethod
    def open(
        cls, spark: SparkSession, warehouse: str | StoragePath, keyspace: str, name: str
    ) -> KeyedTable:
        """Open an existing table using the spec it was created with."""
        definition_path = (
            StoragePath(spark, warehouse) / keyspace / name / "definition.json"
        )
        return cls(
            spark,
            warehouse,
            TableDefinition.from_json(definition_path.read_text()).spec,
        )

    def turn(self) -> threading.RLock:
        """Return the lock that serializes exports to this table within one application.

        No lock is needed across applications, because each batch has its own files and log entry.
        """
        return _table_locks.setdefault(str(self.path), threading.RLock())

    def definition(self) -> TableDefinition | None:
        """Return the stored definition, or None before the first export."""
        definition_path = self.path / "definition.json"
        if self._definition is None and definition_path.exists():
            self._definition = TableDefinition.from_json(definition_path.read_text())
        return self._definition

    def check(self, schema: StructType) -> None:
        """Raise :class:`SchemaError` if the schema is incompatible with the table."""
        check_schema(schema, self.spec)
        definition = self.definition()
        if definition is None:
            return
        if any(
            getattr(definition.spec, attr) != getattr(self.spec, attr)
            for attr in _KEY_SPEC_FIELDS
        ):
            raise SchemaError(
                f"{self.spec.qualified_name} exists with another key: {definition.spec}"
            )
        unknown_fields = sorted(
            _field_signatures(schema) - _field_signatures(definition.schema)
        )
        if unknown_fields:
            raise SchemaError(
                f"{self.spec.qualified_name} has no columns {unknown_fields}"
            )

    def define(self, schema: StructType) -> bool:
        """Create the table if it is missing and return whether it was. An existing definition is never altered."""
        self.check(schema)
        if self.definition() is not None:
            return False
        statements = create_statement(schema, self.spec), insert_statement(
            schema, self.spec
        )
        self._create(TableDefinition(self.spec, schema.toNullable(), *statements))
        # Revalidate, because another application may have created the table first.
        self.check(schema)
        return True

    def marker(self, export_id: str) -> StoragePath:
        """Return the path of the marker file recording that this dataset was exported to the table."""
        return self.path / "markers" / hashlib.sha256(export_id.encode()).hexdigest()

    def is_exported(self, export_id: str) -> bool:
        return self.marker(export_id).exists()

    def mark_exported(self, export_id: str) -> None:
        self.marker(export_id).publish(export_id)

    def seal(self, batch: Batch) -> None:
        """Record that a batch's marker was written. The record persists even if the marker is deleted."""
        self._seal(batch).publish()

    def unmarked_batches(self, export_id: str) -> list[str]:
        """Return the names of a dataset's live batches whose export stopped before writing its marker."""
        candidates = (
            batch
            for batch in self.live_batches()
            if batch.export_id == export_id and batch.awaits_marker
        )
        return [batch.name for batch in candidates if not self._seal(batch).exists()]

    def batches(self) -> list[Batch]:
        """Return all log entries, oldest first."""
        return self._log.batches()

    def live_batches(
        self, without: str | None = None, as_of: datetime | None = None
    ) -> list[Batch]:
        """Return the batches to merge on read, oldest first. See :meth:`read` for the arguments."""
        batches = self.batches()
        if as_of is not None and batches:
            as_of_seconds = to_epoch_seconds(as_of)
            ttl = self.definition().spec.ttl_seconds
            batches = [batch for batch in batches if batch.written_at <= as_of_seconds]
            batches = [
                batch
                for batch in batches
                if not has_ttl(ttl) or as_of_seconds < batch.written_at + ttl
            ]
        replaced_names = {name for batch in batches for name in batch.replaces}
        live = [batch for batch in batches if batch.name not in replaced_names]
        return [
            batch for batch in live if without is None or batch.export_id != without
        ]

    def exports(self) -> dict[str, Batch]:
        """Return the latest batch for each dataset. A re-export supersedes earlier counts and rejected rows."""
        return {
            batch.export_id: batch
            for batch in self.batches()
            if batch.export_id is not None
        }

    def new_batch_name(self, num_pending: int = 0) -> str:
        """Generate a unique name that sorts after all committed batches and ``num_pending`` uncommitted ones."""
        return f"{len(self.batches()) + num_pending + 1:010d}-{uuid4().hex}"

    def commit(self, batch: Batch) -> None:
        """Add a batch to the log, making it visible to readers."""
        self._log.add(batch)

    def write_rows(
        self, df: DataFrame, directory: StoragePath, buckets: int | None = None
    ) -> None:
        """Write a batch's rows without repartitioning, using ``range_id`` as the partition column if present."""
        writer = df.write.partitionBy(RANGE_ID) if RANGE_ID in df.columns else df.write
        if buckets:
            write_buckets(writer, directory, self.stored_spec.primary_key, buckets)
        else:
            writer.parquet(str(directory))

    def receive_runs(
        self, runs: Sequence[SortedRun], directory: StoragePath, throttle: Throttle
    ) -> None:
        """Transfer completed sorted runs into a batch directory."""
        send_runs(runs, directory, throttle)

    def read(
        self,
        tokens: bool = False,
        without: str | None = None,
        as_of: datetime | None = None,
        write_times: bool = False,
    ) -> DataFrame:
        """Return one merged row per primary key, in the table's schema.

        Args:
            tokens: add the partition ``token``. An existing column with that name is renamed to ``own_token``.
            without: the export ID of a dataset to exclude, so a re-export can read the table's prior state.
            as_of: read a snapshot at this time, excluding later exports and data past the stored definition's
                TTL. Expired batches are not scanned. By default, nothing expires.
            write_times: add ``_written_at``, the UTC timestamp of the latest export whose write to the key took effect.
        """
        batches = self.live_batches(without, as_of)
        if write_times:
            return self.presented(
                merge_batches(batches, self._scan_with_times, self.stored_spec), tokens
            )
        if tokens and len(batches) == 1 and batches[0].ranges:
            return self.presented(self.scan(batches, [TOKEN]), tokens)
        return self.presented(
            merge_batches(batches, self.scan, self.stored_spec), tokens
        )

    def presented(self, merged_df: DataFrame, tokens: bool = False) -> DataFrame:
        """Project merged rows onto the full table schema and restore the original column names."""
        df = truncate_timestamps(merged_df, self.stored_spec.version_by)
        table_cols = [
            (
                column(field.name)
                if field.name in df.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in self.stored_schema()
        ]
        metadata_cols = [name for name in (WRITTEN_AT_COL, TOKEN) if name in df.columns]
        df = df.select(*table_cols, *metadata_cols)
        if tokens and TOKEN not in metadata_cols:
            df, metadata_cols = with_token(df, self.stored_spec.partition_key), [
                *metadata_cols,
                TOKEN,
            ]
        return with_original_names(df, *metadata_cols)

    def written_keys(self, without: str | None = None) -> DataFrame | None:
        """Return the primary key of every stored row, including duplicates, or None if there are no live batches."""
        batches = self.live_batches(without)
        if not batches:
            return None
        return rename_columns(
            self.scan(batches).select(*map(column, self.stored_spec.primary_key)),
            original_name,
        )

    def scan(
        self, batches: Sequence[Batch], metadata_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Read batches as stored, without merging. ``metadata_cols`` adds ``token`` or the input row count."""
        batch_cols = {name for batch in batches for name in batch.columns}
        fields = [
            field
            for field in self.stored_schema()
            if field.name in batch_cols or not batches
        ]
        schema = StructType(
            [*fields, *(StructField(name, LongType()) for name in metadata_cols)]
        )
        paths = [
            self.path / directory for batch in batches for directory in batch.folders
        ]
        if len(batches) == 1 and batches[0].buckets:
            return read_buckets(
                *paths, schema, self.stored_spec.primary_key, batches[0].buckets
            )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*map(str, paths))
        )

    def quarantine_folder(self, batch_name: str) -> StoragePath:
        return self.path / "quarantine" / batch_name

    def quarantine(self, without: str | None = None) -> DataFrame | None:
        """Return all exports' rejected rows with their ``reject_reason``, or None if no export has a quarantine."""
        paths_by_schema = defaultdict(list)
        for batch in self.exports().values():
            if batch.rejects_schema and batch.export_id != without:
                paths_by_schema[json.dumps(batch.rejects_schema)].append(
                    str(self.quarantine_folder(batch.name))
                )
        dfs = [
            self.spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(
                *paths
            )
            for schema, paths in paths_by_schema.items()
        ]
        dfs = [with_original_names(df, REJECT_REASON) for df in dfs]
        return (
            reduce(
                lambda left, right: left.unionByName(right, allowMissingColumns=True),
                dfs,
            )
            if dfs
            else None
        )

    def compact(self, min_batches: int = 2) -> None:
        """Rewrite the live batches as one batch so later reads can skip the merge. Bucketing is preserved.

        Replaced files are retained because active readers may still use them. Tables with a TTL are not
        compacted, since each batch expires at its own time.
        """
        with self.turn():
            live = self.live_batches()
            if not live or has_ttl(self.definition().spec.ttl_seconds):
                return
            # In versioned tables, columns written separately have their own versions and must stay in separate batches.
            for batches in (
                group_batches_for_scan(live, self.spec)
                if self.spec.version_by
                else [live]
            ):
                if len(batches) >= max(2, min_batches):
                    self.commit(self._merged_batch(batches))

    def stored_schema(self) -> StructType:
        """Return the table schema with stored column names."""
        definition = self.definition()
        if definition is None:
            raise FileNotFoundError(
                f"{self.spec.qualified_name} has not been created in {self.path}"
            )
        return StructType(
            [
                StructField(stored_name(field.name), field.dataType)
                for field in definition.schema
            ]
        )

    def _merged_batch(self, batches: Sequence[Batch]) -> Batch:
        name = self.new_batch_name()
        df = merge_batches(batches, self.scan, self.stored_spec)
        metrics = Observation()
        observed_df = df.observe(metrics, F.count("*").alias("rows"))
        self.write_rows(observed_df, self.path / rows_folder(name), batches[0].buckets)
        return Batch(
            name,
            None,
            df.columns,
            [rows_folder(name)],
            buckets=batches[0].buckets,
            written_at=max(batch.written_at for batch in batches),
            stored_rows=metrics.get["rows"],
            replaces=[batch.name for batch in batches],
        )

    def _scan_with_times(self, batches: Sequence[Batch]) -> DataFrame:
        def scan_timed(group: Sequence[Batch], epoch_seconds: int) -> DataFrame:
            written_at = from_epoch_micros(
                F.lit(epoch_seconds * MICROS_PER_SECOND), TimestampNTZType()
            )
            return self.scan(group).withColumn(WRITTEN_AT_COL, written_at)

        return reduce(
            DataFrame.union,
            [scan_timed([batch], batch.written_at) for batch in batches]
            or [scan_timed([], 0)],
        )

    def _seal(self, batch: Batch) -> StoragePath:
        return self.path / "batches" / batch.name / "sealed"

    def _create(self, definition: TableDefinition) -> None:
        (self.path / "definition.json").publish(definition.to_json())


def _field_signatures(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}
