"""The commit log of a table's batches, which readers follow incrementally without listing the whole log."""

import json
import threading
from dataclasses import asdict, dataclass, field

from ringload.sources.storage import StoragePath


@dataclass(frozen=True)
class Batch:
    """A commit log entry. Batch names sort in the order in which their exports started.

    Attributes:
        folders: the data directories, relative to the table path.
        ranges: the number of token ranges, if the rows are stored as sorted runs with a ``token`` column.
        buckets: the number of buckets, if the rows are hash-bucketed by primary key.
        written_at: the logical write time of the rows, in Unix epoch seconds.
        rejects_schema: the schema of the export's quarantined rows, if it has a quarantine.
        receipts: the directory of the runs' delivery receipts, relative to the table path.
        replaces: earlier batches compacted into this one, or interrupted attempts at the same export.
        awaits_marker: whether the batch is considered complete only once it is sealed.
        recipe: a hash of an append's input and options, set if a retry could reuse its files.
    """

    name: str
    export_id: str | None
    columns: list[str]
    folders: list[str]
    ranges: int | None = None
    buckets: int | None = None
    written_at: int = 0
    accepted_rows: int = 0
    stored_rows: int = 0
    rejects_schema: dict | None = None
    receipts: str | None = None
    replaces: list[str] = field(default_factory=list)
    awaits_marker: bool = False
    recipe: str | None = None


def rows_folder(batch_name: str) -> str:
    """Return a batch's data directory, relative to the table path."""
    return f"batches/{batch_name}/rows"


class BatchLog:
    """Stores entries in consecutively numbered directories, so readers find new ones by probing the next number.

    Applications that commit concurrently share a sequence number, and each writes its own file. No entry is lost,
    even if the file system does not provide mutual exclusion between writers.
    """

    def __init__(self, folder: StoragePath):
        self._folder = folder
        self._known: dict[str, Batch] = {}
        self._last = 0
        self._lock = threading.RLock()

    def batches(self) -> list[Batch]:
        """Return all entries, oldest first. Only the last known directory and any newer ones are listed."""
        with self._lock:
            while True:
                # Advance past a directory only if it was listed after the next one was created.
                has_next = self._numbered(self._last + 1).exists()
                for entry in self._numbered(self._last).children():
                    if entry.name not in self._known:
                        self._known[entry.name] = Batch(**json.loads(entry.read_text()))
                if not has_next:
                    return [self._known[name] for name in sorted(self._known)]
                self._last += 1

    def add(self, batch: Batch) -> None:
        """Commit a batch. If other writers have advanced past its sequence number, append it again after them."""
        with self._lock:
            while True:
                self.batches()
                (self._numbered(self._last + 1) / f"{batch.name}.json").publish(
                    json.dumps(asdict(batch))
                )
                if not self._numbered(self._last + 2).exists():
                    return

    def _numbered(self, number: int) -> StoragePath:
        return self._folder / f"{number:010d}"
