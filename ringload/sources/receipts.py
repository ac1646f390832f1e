"""Track which runs of a bulk export have been delivered, so a restarted export can resume after them."""

import hashlib
import json
from typing import NamedTuple

from pyspark.sql import DataFrame

from ringload.sources.log import Batch
from ringload.sources.storage import StoragePath


class ExportTotals(NamedTuple):
    """An export's loadable row count (including duplicates), distinct key count and optional manifest statistics."""

    accepted: int
    stored: int
    stretches: list | None


class ReceiptStore:
    """Stores one small receipt file per delivered run, identifying the attempt that delivered it.

    Attempts share receipts if they would produce identical runs and no other export was committed to the
    table in between. Runs are delivered in ring order, so the receipts cover the ranges before ``next_range``.

    Args:
        batch_name: this attempt's batch name, whose numeric prefix indicates how many exports preceded it.
        run_fingerprint: all other inputs that determine the contents of the runs.
    """

    def __init__(
        self,
        table_path: StoragePath,
        batch_name: str,
        ranges: int,
        run_fingerprint: list,
    ):
        resume_key = json.dumps([batch_name.partition("-")[0], ranges, run_fingerprint])
        self.ranges = ranges
        self.folder_name = f"progress/{hashlib.sha256(resume_key.encode()).hexdigest()}"
        self._folder = table_path / self.folder_name
        self._batch_name = batch_name
        parsed_names = (
            receipt.name.partition("@") for receipt in self._folder.children()
        )
        self.earlier = {
            int(range_id): attempt for range_id, _, attempt in parsed_names if attempt
        }
        self.next_range = max(self.earlier, default=-1) + 1

    def whole_totals(self, staged_totals: ExportTotals) -> ExportTotals:
        """Return the full export's totals. The first attempt stages every run and saves its totals for retries."""
        totals_path = self._folder / "_totals"
        totals_path.publish(json.dumps(staged_totals))
        return ExportTotals(*json.loads(totals_path.read_text()))

    def receipt(self, range_id: int) -> StoragePath:
        """Return the path of the receipt that marks a run as delivered by this attempt."""
        return self._folder / f"{range_id}@{self._batch_name}"


def read_receipts(table_path: StoragePath, batch: Batch) -> DataFrame:
    """Read the per-run results of a verified delivery: staged bytes, delivered bytes and whether the files match."""
    reader = table_path.spark.read.schema(
        "range_id int, staged_bytes long, delivered_bytes long, intact boolean"
    )
    return reader.json(str(table_path / batch.receipts))
