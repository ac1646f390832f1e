"""Read, size and prepare input datasets for export."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ringload.operators.backlog import MARKER_SUFFIX
from ringload.operators.validation import ValidationResult
from ringload.sources.listing import files_fingerprint, stored_bytes
from ringload.sources.storage import StoragePath


def scan_parquet(
    spark: SparkSession, path: str | StoragePath, schema: StructType | str | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids the schema inference job."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(str(path))


def dataset_size(spark: SparkSession, path: str | StoragePath) -> int:
    """Return the size in bytes of a file, or of all files under a directory, including hidden files."""
    return stored_bytes(StoragePath(spark, path))


@dataclass(frozen=True)
class Dataset:
    """The input of an export, together with the transformations that prepare it.

    Evaluation is lazy: nothing is read or transformed until the export confirms that it has work left to do.

    Attributes:
        name: the identifier under which a table records the dataset. A table loads each name only once.
        screened: whether the dataset separates out its own rejected rows. If not, the export validates the rows
            against the table's key.
        unique: whether the rows are unique on the table's primary key.
        marker: a directory next to the input that also marks it as exported (see :meth:`marked_in_place`).
        versions: the caller-supplied version of each step.
        reduced_from: the schema of the source dataset, if the rows are the output of ``deduplicate_by_hash``. Only
            ``append_by_day`` and ``append_to_tables`` create such datasets.
    """

    name: str
    load: Callable[[], ValidationResult]
    location: StoragePath | None = None
    screened: bool = False
    unique: bool = False
    marker: StoragePath | None = None
    versions: tuple[str | None, ...] = ()
    reduced_from: StructType | None = None

    @classmethod
    def parquet(
        cls,
        spark: SparkSession,
        path: str | StoragePath,
        name: str | None = None,
        schema: StructType | str | None = None,
    ) -> Dataset:
        """Create a dataset from a Parquet file or directory. ``name`` defaults to the full path."""
        location = StoragePath(spark, path)
        return cls(
            name or str(location),
            lambda: ValidationResult(scan_parquet(spark, location, schema), None),
            location,
        )

    @classmethod
    def of(cls, df: DataFrame, name: str) -> Dataset:
        """Create a dataset from a DataFrame."""
        return cls(name, lambda: ValidationResult(df, None))

    def fingerprint(self) -> list | None:
        """Return a fingerprint of the input files and step versions, for change detection.

        Returns None for a DataFrame input or an unversioned step, since changes to those cannot be detected.
        """
        if self.location is None or None in self.versions:
            return None
        return [files_fingerprint(self.location), *self.versions]

    def marked_in_place(self) -> Dataset:
        """Also check for and write the empty marker directory ``<input>_exported_to_cass``, used by backlog plans.

        The marker does not identify a destination, so use this only for a dataset exported to a single table.
        """
        if self.location is None:
            raise ValueError(f"{self.name} is not stored anywhere")
        return replace(
            self, marker=self.location.parent / f"{self.location.name}{MARKER_SUFFIX}"
        )

    def transform(
        self, func: Callable[[DataFrame], DataFrame], version: str | None = None
    ) -> Dataset:
        """Apply ``func`` to the accepted rows.

        An interrupted export resumes only with the same ``version``, so change it whenever ``func`` changes.
        """

        def load() -> ValidationResult:
            accepted_df, rejected_df = self.load()
            return ValidationResult(func(accepted_df), rejected_df)

        return replace(
            self, load=load, unique=False, versions=(*self.versions, version)
        )

    def screen(
        self,
        validate: Callable[[DataFrame], ValidationResult],
        version: str | None = None,
    ) -> Dataset:
        """Split off rejected rows at this step. Later steps must keep the accepted rows loadable.

        See :meth:`transform` for ``version``.
        """
        if self.screened:
            raise ValueError(f"{self.name} is screened already")
        versions = (*self.versions, version)
        return replace(
            self,
            load=lambda: validate(self.load().accepted),
            screened=True,
            versions=versions,
        )

    def loadable(self) -> Dataset:
        """Declare that the steps produce only loadable rows, so the export needs no quarantine.

        The export still counts unloadable rows while writing, and fails if it finds any.
        """
        return replace(self, screened=True)

    def one_row_per_key(self) -> Dataset:
        """Declare that the steps produce no duplicate keys, which avoids the deduplication shuffle."""
        return replace(self, unique=True)
