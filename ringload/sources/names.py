"""Escape column names for storage, so a dataset's columns cannot collide with those that an export adds."""

import re
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame

from ringload.functions.tokens import RANGE_ID, TOKEN
from ringload.operators.validation import REJECT_REASON
from ringload.plans.spec import TableSpec

_PREFIX = "own_"
# All other columns that an export adds begin with an underscore.
_RESERVED_NAME_PATTERN = re.compile(
    f"({_PREFIX})*({TOKEN}|{RANGE_ID}|{REJECT_REASON}|_.*)", re.IGNORECASE | re.DOTALL
)


def stored_name(name: str) -> str:
    """Escape a reserved name: ``token`` to ``own_token``, ``own_token`` to ``own_own_token``. Others are unchanged."""
    return _PREFIX + name if _RESERVED_NAME_PATTERN.fullmatch(name) else name


def original_name(name: str) -> str:
    """Unescape a column name. This is the inverse of :func:`stored_name`."""
    return (
        name.removeprefix(_PREFIX) if _RESERVED_NAME_PATTERN.fullmatch(name) else name
    )


def rename_columns(df: DataFrame, rename: Callable[[str], str]) -> DataFrame:
    """Apply ``rename`` to every column name."""
    new_names = list(map(rename, df.columns))
    return df if new_names == df.columns else df.toDF(*new_names)


def with_original_names(df: DataFrame, *added_cols: str) -> DataFrame:
    """Restore the original column names, except those that would collide with ``added_cols``."""
    collision_pattern = re.compile(
        f"({_PREFIX})*({'|'.join(added_cols)})", re.IGNORECASE
    )
    return rename_columns(
        df,
        lambda name: name if collision_pattern.fullmatch(name) else original_name(name),
    )


def stored_spec(spec: TableSpec) -> TableSpec:
    """Return the spec with its column names escaped for storage."""
    field_names = ("partition_key", "clustering", "version_by")
    return replace(
        spec,
        **{
            field: tuple(map(stored_name, getattr(spec, field)))
            for field in field_names
        },
    )
