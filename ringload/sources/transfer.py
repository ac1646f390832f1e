"""Executor-side delivery functions for rate-limited transfer of files and rows."""

import sys
import time
from collections.abc import Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from ringload.sources.arrow_files import locate

# Serialize these functions with the task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# URIs of a run's source directory, its target directory, and an optional empty marker file written on completion.
RunCopy = tuple[str, str, str | None]


class RateLimiter:
    """Track the bytes a task has sent and sleep whenever it exceeds the configured rate."""

    def __init__(self, bytes_per_second: float):
        self.sent = 0
        self._rate = bytes_per_second
        self._started = time.monotonic()

    def wait_after(self, num_bytes: int) -> None:
        self.sent += num_bytes
        time.sleep(max(0.0, self._started + self.sent / self._rate - time.monotonic()))


def pass_rows(
    batches: Iterator[pa.RecordBatch], bytes_per_second: float, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows unchanged in chunks of about ``chunk_bytes``, throttled by their in-memory size."""
    limiter = RateLimiter(bytes_per_second)
    for batch in batches:
        chunk_rows = max(1, batch.num_rows * chunk_bytes // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, chunk_rows):
            chunk = batch.slice(start, chunk_rows)
            yield chunk
            limiter.wait_after(chunk.nbytes)


def copy_runs(
    tasks: Iterator[pa.RecordBatch],
    shares: Sequence[Sequence[RunCopy]],
    bytes_per_second: float,
    chunk_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Copy the runs in ``shares`` for each index in ``tasks``, in order, and yield the total bytes sent."""
    limiter = RateLimiter(bytes_per_second)
    for batch in tasks:
        for task_index in batch.column(0).to_pylist():
            for source, target, marker_uri in shares[task_index]:
                _copy_directory(source, target, limiter, chunk_bytes)
                if marker_uri:
                    marker_fs, marker_path = locate(marker_uri)
                    marker_fs.open_output_stream(marker_path, compression=None).close()
    yield pa.record_batch({"sent_bytes": pa.array([limiter.sent], pa.int64())})


def _copy_directory(
    source: str, target: str, limiter: RateLimiter, chunk_bytes: int
) -> None:
    """Copy files in chunks. Each file is renamed into place once complete, so a retried task skips existing files."""
    (source_fs, source_dir), (target_fs, target_dir) = locate(source), locate(target)
    target_fs.create_dir(target_dir)
    existing_names = {
        info.base_name for info in target_fs.get_file_info(fs.FileSelector(target_dir))
    }
    for info in sorted(
        source_fs.get_file_info(fs.FileSelector(source_dir)),
        key=lambda info: info.base_name,
    ):
        if info.base_name in existing_names or info.base_name.startswith((".", "_")):
            continue
        temp_path = f"{target_dir}/.{uuid4().hex}"
        with (
            source_fs.open_input_stream(info.path, compression=None) as reader,
            target_fs.open_output_stream(temp_path, compression=None) as writer,
        ):
            while chunk := reader.read(min(chunk_bytes, max(info.size, 1))):
                limiter.wait_after(writer.write(chunk))
        target_fs.move(temp_path, f"{target_dir}/{info.base_name}")
