"""Deliver staged runs with rate limiting, to avoid overloading the destination."""

import json
import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.tokens import RANGE_ID
from ringload.operators.layout import MIB
from ringload.session import run_together
from ringload.sources.arrow_files import can_open_with_arrow, locate
from ringload.sources.relay import relay_runs
from ringload.sources.runs import SortedRun, list_runs, read_runs_in_order
from ringload.sources.storage import StoragePath
from ringload.sources.transfer import copy_runs, pass_rows

logger = logging.getLogger(__name__)

# Spark config keys for a cluster's limits: rate in Mbit/s, buffer size in MiB, and number of concurrent sender tasks.
RATE_SETTING = "spark.cassandra.throughput_mbits_per_sec"
BUFFER_SETTING = "spark.cassandra.throughput_buffer_size"
SENDERS_SETTING = "spark.ringload.senders"


class MissingSettingError(ValueError):
    """A required Spark setting is missing. Raised before anything is written."""


class DamagedRunError(OSError):
    """A delivered run does not match the staged run. No receipt was written, and the export was not committed."""


@dataclass(frozen=True)
class Throttle:
    """Throughput limits for a delivery. They affect only its duration, never the data delivered.

    Attributes:
        mbits_per_second: the maximum average rate across all transfers.
        buffer_bytes: the maximum number of bytes read but not yet written, across all transfers.
        senders: the number of sender tasks, each sending one run at a time. They share the rate and the buffer.
        runs_per_job: the number of runs submitted to the senders at once and then removed from staging.
    """

    mbits_per_second: float
    buffer_bytes: int
    senders: int = 1
    runs_per_job: int = 256

    def __post_init__(self) -> None:
        if (
            min(
                self.mbits_per_second,
                self.buffer_bytes,
                self.senders,
                self.runs_per_job,
            )
            <= 0
        ):
            raise ValueError(f"all limits must be positive: {self}")

    @classmethod
    def from_settings(
        cls, spark: SparkSession, fallback: "Throttle | None" = None
    ) -> "Throttle":
        """Read the limits from the Spark config. Without a ``fallback``, rate and buffer size are required."""
        config_keys = (RATE_SETTING, BUFFER_SETTING, SENDERS_SETTING)
        rate, buffer_mib, senders = (spark.conf.get(key, None) for key in config_keys)
        missing_keys = [
            key for key, value in zip(config_keys, (rate, buffer_mib)) if value is None
        ]
        if missing_keys and fallback is None:
            raise MissingSettingError(
                f"a delivery needs its limits: set {' and '.join(missing_keys)}"
            )
        defaults = fallback or cls(float(rate), int(buffer_mib) * MIB)
        return replace(
            defaults,
            mbits_per_second=defaults.mbits_per_second if rate is None else float(rate),
            buffer_bytes=(
                defaults.buffer_bytes if buffer_mib is None else int(buffer_mib) * MIB
            ),
            senders=int(senders or defaults.senders),
        )

    @property
    def bytes_per_second(self) -> float:
        return self.mbits_per_second * 1_000_000 / 8

    def share(self, num_transfers: int) -> "Throttle":
        """Return the limits for each of ``num_transfers`` concurrent transfers."""
        return Throttle(
            self.mbits_per_second / num_transfers,
            max(1, self.buffer_bytes // num_transfers),
        )


def send_runs(
    runs: Sequence[SortedRun], target: StoragePath, throttle: Throttle
) -> None:
    """Copy the runs' files unchanged to the ``target`` directory, in order, and write their receipts.

    Each sender is a single task that processes its share of the runs. Files are copied with Arrow if it can access
    both file systems, and otherwise through Spark's own readers and writers (see :func:`relay_runs`).
    """
    if can_open_with_arrow(target, *(run.folder for run in runs)):
        _copy_runs(runs, target, throttle)
        return
    num_senders = min(throttle.senders, len(runs))
    sender_throttle = throttle.share(num_senders)
    relay = partial(
        relay_runs,
        bytes_per_second=sender_throttle.bytes_per_second,
        buffer_bytes=sender_throttle.buffer_bytes,
    )
    run_together(
        target.spark,
        *(
            partial(relay, runs[sender_id::num_senders], target)
            for sender_id in range(num_senders)
        ),
    )
    write_receipts(runs)


def verify_runs(runs: Sequence[SortedRun], target: StoragePath) -> None:
    """Compare checksums of the staged and delivered files, computed on executors, and write the results as receipts.

    Raises :class:`DamagedRunError` for the first run whose file names or contents differ.
    """

    def compute_checksums(folders: Sequence[StoragePath]) -> dict[str, tuple[int, str]]:
        files_df = target.spark.read.format("binaryFile").load(list(map(str, folders)))
        file_digest = F.concat(
            F.substring_index("path", "/", -1), F.sha2("content", 256)
        )
        checksums_df = files_df.groupBy(
            F.split_part("path", F.lit("/"), F.lit(-2))
        ).agg(
            F.sum("length"),
            F.sha2(F.concat_ws("/", F.sort_array(F.collect_list(file_digest))), 256),
        )
        return {
            name: (size, checksum) for name, size, checksum in checksums_df.collect()
        }

    folder_lists = [run.folder for run in runs], [
        target / run.folder.name for run in runs
    ]
    staged, delivered = run_together(
        target.spark, *(partial(compute_checksums, folders) for folders in folder_lists)
    )
    for run in runs:
        expected = staged[run.folder.name]
        actual = delivered.get(run.folder.name)
        if expected != actual:
            raise DamagedRunError(
                f"{target / run.folder.name} differs from {run.folder}"
            )
        result = {
            RANGE_ID: run.range_id,
            "staged_bytes": expected[0],
            "delivered_bytes": actual[0],
            "intact": True,
        }
        if run.receipt:
            run.receipt.publish(json.dumps(result))


def write_runs(
    runs: Sequence[SortedRun], throttle: Throttle, write: Callable[[DataFrame], None]
) -> None:
    """Call ``write`` once per sender with that sender's share of the rows, then write the runs' receipts.

    All of these runs are resent after an interruption, so writes to the destination must be idempotent.
    """
    if not runs:
        return
    num_senders = min(throttle.senders, len(runs))

    def send(sender_id: int) -> None:
        write(
            read_throttled_rows(
                runs[sender_id::num_senders], throttle.share(num_senders)
            )
        )

    run_together(
        runs[0].folder.spark,
        *(partial(send, sender_id) for sender_id in range(num_senders)),
    )
    write_receipts(runs)


def read_throttled_rows(runs: Sequence[SortedRun], throttle: Throttle) -> DataFrame:
    """Read one or more runs with :func:`read_runs_in_order`, rate-limiting the rows passed to the downstream writer."""
    df = read_runs_in_order(runs)
    rate_limit = partial(
        pass_rows,
        bytes_per_second=throttle.bytes_per_second,
        chunk_bytes=throttle.buffer_bytes,
    )
    return df.mapInArrow(rate_limit, df.schema)


def write_receipts(runs: Sequence[SortedRun]) -> None:
    """Mark the runs as delivered, in order."""
    for run in runs:
        if run.receipt:
            run.receipt.publish()


def load_runs(
    spark: SparkSession,
    path: str | StoragePath,
    target: str | StoragePath,
    throttle: Throttle,
) -> None:
    """Deliver all runs under ``path`` to the ``target`` directory, in ring order."""
    for job_runs in batched(list_runs(StoragePath(spark, path)), throttle.runs_per_job):
        send_runs(job_runs, StoragePath(spark, target), throttle)


def check_access(*paths: StoragePath) -> None:
    """Fail fast, before anything is staged, if senders would use Arrow on a remote store that denies it access."""
    if can_open_with_arrow(*paths) and any(path.scheme != "file" for path in paths):
        uris = [path.encoded() for path in paths]

        def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for filesystem, path in map(locate, uris):
                filesystem.get_file_info(path)
            yield from batches

        paths[0].spark.range(1, numPartitions=1).mapInArrow(probe, "id long").collect()


def _copy_runs(
    runs: Sequence[SortedRun], target: StoragePath, throttle: Throttle
) -> None:
    num_senders = min(throttle.senders, len(runs))
    # Receipts must have no gaps, so with multiple senders they are written only after all senders finish.
    transfers = [
        (
            run.folder.encoded(),
            (target / run.folder.name).encoded(),
            run.receipt.encoded() if run.receipt and num_senders == 1 else None,
        )
        for run in runs
    ]
    sender_throttle = throttle.share(num_senders)
    shares = [transfers[sender_id::num_senders] for sender_id in range(num_senders)]
    copy = partial(
        copy_runs,
        shares=shares,
        bytes_per_second=sender_throttle.bytes_per_second,
        chunk_bytes=sender_throttle.buffer_bytes,
    )
    results = (
        target.spark.range(num_senders, numPartitions=num_senders)
        .mapInArrow(copy, "sent_bytes long")
        .collect()
    )
    if num_senders > 1:
        write_receipts(runs)
    logger.info(
        "sent %d bytes in %d runs",
        sum(result.sent_bytes for result in results),
        len(runs),
    )
