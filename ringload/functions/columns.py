"""Helpers for building expressions over arbitrarily named columns."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.col(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    """Return the top-level columns with these literal names."""
    return [column(name) for name in names]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; return false if there are none."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else F.lit(False)


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the named columns is null."""
    return any_of(col.isNull() for col in columns(names))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Catalyst inlines a projected expression into every filter it pushes down. It does not push a
    filter below the generator that produces its input, so a single-element ``explode`` acts as an
    optimization barrier. Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(value))
