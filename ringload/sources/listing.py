"""List the files under a path to compute their total size and detect changes."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.sources.arrow_files import can_open_with_arrow, locate
from ringload.sources.storage import StoragePath

_ENTRY_SCHEMA = "folder string, size_bytes long"
# Directories are repartitioned across tasks for this many levels; below that, each task lists its own recursively.
_DISTRIBUTED_LISTING_DEPTH = 2


def stored_bytes(path: StoragePath) -> int:
    """Return the size in bytes of a file, or of all files under a directory, including hidden files.

    Subdirectories are listed and summed on executors. If they cannot use Arrow, this falls back to the file system's
    content summary, which is a single call on HDFS.
    """
    if path.is_file() or not can_open_with_arrow(path):
        return path.summary_bytes()
    entries_df = path.spark.range(1, numPartitions=1).select(
        F.lit("").alias("folder"), F.col("id").alias("size_bytes")
    )
    for _ in range(_DISTRIBUTED_LISTING_DEPTH):
        entries_df = _expand_folders(entries_df, path.encoded(), recursive=False)
        entries_df = entries_df.repartition(path.spark.sparkContext.defaultParallelism)
    return (
        _expand_folders(entries_df, path.encoded(), recursive=True)
        .agg(F.sum("size_bytes"))
        .first()[0]
    )


def _expand_folders(entries_df: DataFrame, root_uri: str, recursive: bool) -> DataFrame:
    """Replace each directory with the total size of its files and, unless ``recursive``, with its subdirectories."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = locate(root_uri)
        for batch in batches:
            subfolders = []
            total_bytes = sum(batch["size_bytes"].to_pylist())
            for folder in batch["folder"].drop_null().to_pylist():
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(folder or root_path, recursive=recursive)
                )
                total_bytes += sum(info.size for info in file_infos if info.is_file)
                subfolders += [
                    info.path
                    for info in file_infos
                    if info.type == fs.FileType.Directory and not recursive
                ]
            columns = [
                pa.array([None, *subfolders], pa.string()),
                pa.array([total_bytes, *[0] * len(subfolders)], pa.int64()),
            ]
            yield pa.record_batch(columns, ["folder", "size_bytes"])

    return entries_df.mapInArrow(list_folders, _ENTRY_SCHEMA)


def files_fingerprint(path: StoragePath) -> str:
    """Return a fingerprint of the name, size and modification time of every file Spark would read under the path."""
    files_df = (
        path.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    file_count, combined_hash = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count}_{combined_hash}"
