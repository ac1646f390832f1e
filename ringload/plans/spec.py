"""The specification of a keyed table."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z0-9_]{1,48}")


class SchemaError(ValueError):
    """A dataset's schema is incompatible with the table. Raised before anything is written."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, primary key and retention settings. The schema is taken from the first export.

    Attributes:
        partition_key: the columns hashed to a token that determines a row's position on the ring.
        clustering: the columns that order rows within a partition.
        ttl_seconds: the time to live of a row after it is written. The option is omitted if None or negative.
        gc_grace_seconds: how long tombstones are retained. The option is omitted if None or negative.
        version_by: if set, the row with the highest values in these columns is kept for each key, regardless
            of export order. Otherwise the latest export takes precedence (last write wins).
    """

    keyspace: str
    name: str
    partition_key: Sequence[str]
    clustering: Sequence[str] = ()
    ttl_seconds: int | None = None
    gc_grace_seconds: int | None = None
    version_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        for field in ("partition_key", "clustering", "version_by"):
            column_names = getattr(self, field)
            object.__setattr__(
                self,
                field,
                (
                    (column_names,)
                    if isinstance(column_names, str)
                    else tuple(column_names)
                ),
            )
        for name in (self.keyspace, self.name):
            if not _TABLE_NAME_PATTERN.fullmatch(name):
                raise ValueError(
                    f"{name!r} is not a name of 1 to 48 letters, digits and underscores"
                )
        if not self.partition_key:
            raise ValueError(f"{self.qualified_name} needs a partition key")
        if len(set(self.primary_key)) < len(self.primary_key):
            raise ValueError(
                f"the primary key of {self.qualified_name} names a column twice"
            )

    @classmethod
    def from_keys(
        cls, keyspace: str, name: str, keys: Sequence[str], *retention: int | None
    ) -> "TableSpec":
        """Build a spec from a CQL-style key list. The first entry is the partition key, ``"(a,b)"`` if composite."""
        partition_key = [
            part.strip()
            for part in keys[0].strip().removeprefix("(").removesuffix(")").split(",")
        ]
        return cls(keyspace, name, partition_key, keys[1:], *retention)

    def require_columns(self, column_names: Sequence[str]) -> None:
        """Raise :class:`SchemaError` if any key or version column is missing from ``column_names``."""
        missing = [
            name
            for name in (*self.primary_key, *self.version_by)
            if name not in column_names
        ]
        if missing:
            raise SchemaError(
                f"{self.qualified_name} needs the columns {missing}, which the data lacks"
            )

    def without_versions(self) -> "TableSpec":
        """Return a copy without version columns, for operations that use only the key columns."""
        return replace(self, version_by=())

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (*self.partition_key, *self.clustering)

    @property
    def qualified_name(self) -> str:
        return f"{self.keyspace}.{self.name}"
