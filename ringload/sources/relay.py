"""Copy Parquet files byte for byte on any file system that Spark can access, using Spark's own credentials.

Spark has a binary file source but no matching sink. The text sink works as a substitute: it writes each value's bytes
without validation, followed by a line separator. All Parquet files end in the same bytes, so stripping that suffix and
using it as the separator reproduces the file exactly. Nothing is decoded, sorted or shuffled, and no Python worker runs.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ringload.sources.runs import SortedRun, union_in_order, sort_by_write_order
from ringload.sources.storage import StagingDirectory, StoragePath

# Suffix of Parquet's "PAR1" magic bytes. It also occurs by chance about every 64 KiB, splitting large files into chunks.
_END_MARKER = "R1"
# The run of a skewed partition can have any number of files, and a failed job is retried in full.
_FILES_PER_JOB = 4096
# Listing and renaming are I/O-bound.
_THREADS = 8
_NANOS_PER_MILLI = 1_000_000


class _File(NamedTuple):
    source: StoragePath
    copy: StoragePath
    run: str
    size: int


def relay_runs(
    runs: Sequence[SortedRun],
    target: StoragePath,
    bytes_per_second: float,
    buffer_bytes: int,
) -> None:
    """Copy the run files missing from ``target`` through a single task, one file at a time in run order.

    Files that fit in the buffer are copied whole, many per job. Each larger file is streamed in chunks in its own job.
    Copies are written to a hidden staging directory and renamed once their job succeeds.
    """
    with ThreadPoolExecutor(_THREADS) as pool:
        files = [
            file
            for missing in pool.map(lambda run: _missing_files(run, target), runs)
            for file in missing
        ]
    for fits_in_buffer, group in groupby(files, lambda file: file.size <= buffer_bytes):
        for job_files in batched(group, _FILES_PER_JOB if fits_in_buffer else 1):
            with StagingDirectory(target, hidden=True) as staging_dir:
                copy_files = (
                    _copy_whole_files if fits_in_buffer else _copy_file_in_chunks
                )
                _move_to_destination(
                    copy_files(job_files, staging_dir.path, bytes_per_second),
                    staging_dir.path,
                )


def _missing_files(run: SortedRun, target: StoragePath) -> list[_File]:
    folder = target / run.folder.name
    existing = folder.file_sizes()
    sizes = sorted(run.folder.file_sizes().items())
    return [
        _File(run.folder / name, folder / name, folder.name, size)
        for name, size in sizes
        if name not in existing
    ]


def _copy_whole_files(
    files: Sequence[_File], transit: StoragePath, bytes_per_second: float
) -> list[_File]:
    """Copy each file to ``transit`` and return the files in write order."""

    def scan(paths: list[str]) -> DataFrame:
        return transit.spark.read.format("binaryFile").load(paths)

    # A single scan would order the files by size, so scan each run separately.
    paths_by_run = [
        [str(file.source) for file in run_files]
        for _, run_files in groupby(files, lambda file: file.run)
    ]
    with ThreadPoolExecutor(_THREADS) as pool:
        files_df = union_in_order(list(pool.map(scan, paths_by_run))).coalesce(1)
    observation = Observation()
    files_df = files_df.observe(
        observation, F.collect_list(F.substring_index("path", "/", -2)).alias("names")
    )
    invalid_file_error = F.raise_error(
        F.concat(F.lit("not a finished Parquet file: "), "path")
    )
    body = F.substring("content", 1, F.col("length").cast("int") - len(_END_MARKER))
    body = F.when(F.endswith("content", F.lit(_END_MARKER.encode())), body).otherwise(
        invalid_file_error
    )
    _write_text_files(
        _throttle_rows(files_df, F.col("length"), bytes_per_second).select(
            body.cast("string")
        ),
        transit,
        values_per_file=1,
    )
    files_by_name = {f"{file.run}/{file.source.name}": file for file in files}
    return [files_by_name[name] for name in observation.get["names"]]


def _copy_file_in_chunks(
    files: Sequence[_File], transit: StoragePath, bytes_per_second: float
) -> Sequence[_File]:
    """Copy a single file to ``transit``, holding only one chunk in memory at a time."""
    (file,), observation = files, Observation()
    chunks_df = transit.spark.read.text(str(file.source), lineSep=_END_MARKER).select(
        "value", "_metadata.file_block_start"
    )
    chunks_df = chunks_df.coalesce(1).observe(
        observation, F.collect_list("file_block_start").alias("blocks")
    )
    throttled_df = _throttle_rows(
        chunks_df, F.octet_length("value") + len(_END_MARKER), bytes_per_second
    )
    _write_text_files(throttled_df.select("value"), transit, values_per_file=0)
    if (block_offsets := observation.get["blocks"]) != sorted(block_offsets):
        raise OSError(f"the blocks of {file.source} were read out of order")
    return files


def _throttle_rows(
    df: DataFrame, row_bytes: Column, bytes_per_second: float
) -> DataFrame:
    """Delay each row by the time needed to transfer its bytes at the given rate."""
    nanos = F.ceil(row_bytes * (1e9 / bytes_per_second))
    sleep_exprs = (
        F.reflect(
            F.lit("java.lang.Thread"),
            F.lit("sleep"),
            F.call_function("div", nanos, F.lit(_NANOS_PER_MILLI)),
        ),
        F.reflect(
            F.lit("java.util.concurrent.locks.LockSupport"),
            F.lit("parkNanos"),
            nanos % _NANOS_PER_MILLI,
        ),
    )
    return df.filter(F.length(F.concat_ws("", *sleep_exprs)) >= 0)


def _write_text_files(
    df: DataFrame, transit: StoragePath, values_per_file: int
) -> None:
    df.write.option("maxRecordsPerFile", values_per_file).text(
        str(transit), compression="none", lineSep=_END_MARKER
    )


def _move_to_destination(files: Sequence[_File], transit: StoragePath) -> None:
    sizes = transit.file_sizes()
    part_names = sort_by_write_order(sizes)
    if [sizes[name] for name in part_names] != [file.size for file in files]:
        raise OSError(f"the copies in {transit} differ in size from their sources")
    with ThreadPoolExecutor(_THREADS) as pool:
        list(
            pool.map(
                lambda name, file: (transit / name).move_to(file.copy),
                part_names,
                files,
            )
        )
