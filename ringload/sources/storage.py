"""Hadoop FileSystem path utilities for listing directories and managing small metadata files."""

from __future__ import annotations

import copy
from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

# Maximum number of names to check individually before falling back to a directory listing.
_PROBED_NAMES = 64


class StoragePath:
    """A path such as ``hdfs://...``, ``s3a://...`` or a local path, accessed with the session's credentials."""

    def __init__(self, spark: SparkSession, uri: str | StoragePath):
        self.spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(uri))
        filesystem = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._uri = filesystem.makeQualified(path).toString()
        # The default local file system hides checksum files, which would make reported sizes inaccurate.
        self._files = (
            filesystem.getRawFileSystem() if self.scheme == "file" else filesystem
        )

    def __str__(self) -> str:
        return self._uri

    def __repr__(self) -> str:
        return f"StoragePath({self._uri!r})"

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(f"{self._uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self._uri.rpartition("/")[2]

    @property
    def scheme(self) -> str:
        return self._uri.partition(":")[0]

    @property
    def parent(self) -> StoragePath:
        return self._at(self._path().getParent().toString())

    def encoded(self) -> str:
        """Return the path as a percent-encoded URI, for non-Spark clients."""
        return self._path().toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path())

    def is_file(self) -> bool:
        return self._files.isFile(self._path())

    def is_under(self, directory: StoragePath) -> bool:
        return self._uri.startswith(f"{directory}/")

    def children(self) -> list[StoragePath]:
        """List non-hidden entries sorted by name, or return an empty list if the directory does not exist."""
        if not self.exists():
            return []
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path())
        )
        if len(paths) == 0:
            return []
        # Fetch the listing as a single string, "{dir/a,dir/b}", to avoid one Py4J call per entry.
        listing = getattr(jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
        directory = paths[0].toString().rpartition("/")[0]
        names = sorted(f",{listing[1:-1]}".split(f",{directory}/")[1:])
        return [self / name for name in names if not _is_hidden(name)]

    def existing(self, names: Collection[str]) -> list[str]:
        """Return the given names that exist in this directory, sorted."""
        if len(names) <= _PROBED_NAMES:
            return [name for name in sorted(names) if (self / name).exists()]
        return [child.name for child in self.children() if child.name in names]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each non-hidden file, or an empty dict if the directory does not exist."""
        statuses = self._files.listStatus(self._path()) if self.exists() else []
        named_statuses = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status.getLen()
            for name, status in named_statuses
            if not _is_hidden(name)
        }

    def summary_bytes(self) -> int:
        """Return the total bytes under this path as reported by the file system, including hidden files."""
        return self._files.getContentSummary(self._path()).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path())
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        if not self._files.mkdirs(self._path()):
            raise OSError(f"could not create {self}")

    def move_to(self, destination: StoragePath) -> None:
        """Rename output of the current run to its final path, which must be unused and on the same file system."""
        destination.parent.make_folder()
        if not self._files.rename(self._path(), destination._path()):
            raise OSError(f"could not rename {self} to {destination}")

    def publish(self, text: str = "") -> None:
        """Atomically create a small file. An existing file is left unchanged."""
        if self.exists():
            return
        temp_path = (self.parent / f".{uuid4().hex}")._path()
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path()):
            self._files.delete(temp_path, False)
            if not self.exists():
                raise OSError(f"could not create {self}")

    def _path(self):
        return self._path_class(self._uri)

    def _at(self, uri: str) -> StoragePath:
        new_path = copy.copy(self)
        new_path._uri = uri
        return new_path


class StagingDirectory:
    """A temporary directory for intermediate output, deleted when the ``with`` block exits, even on error.

    This is the only data the library deletes on shared storage. If ``hidden`` is set, readers of the parent skip it.
    """

    def __init__(self, parent: StoragePath, hidden: bool = False):
        self.path = parent / f"{'_' if hidden else ''}staging-{uuid4().hex}"

    def __enter__(self) -> StagingDirectory:
        return self

    def __exit__(self, *_) -> None:
        self.path._files.delete(self.path._path(), True)

    def discard(self, name: str) -> None:
        """Delete a child that is no longer needed, to free space early."""
        if name in ("", ".", "..") or "/" in name:
            raise ValueError(f"{name!r} is not the name of a child of {self.path}")
        self.path._files.delete((self.path / name)._path(), True)


def _is_hidden(name: str) -> bool:
    """Apply Spark's hidden-file rule, which keeps partition directories visible even with a leading underscore."""
    return name.startswith(".") or (name.startswith("_") and "=" not in name)
