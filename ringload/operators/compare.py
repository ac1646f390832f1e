"""Compare two snapshots of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from ringload.functions.columns import column, columns, quoted

CHANGE_KIND = "change_kind"
DIFFERING_COLUMNS = "differing_columns"
ADDED = "added"
STALE = "stale"
CHANGED = "changed"


def diff_by_key(
    old_df: DataFrame,
    new_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys whose rows differ between two tables. Each table must have one row per key.

    ``change_kind`` is ``added`` for a key only in ``new_df``, ``stale`` for a key only in ``old_df``,
    and ``changed`` if any of ``compare_cols`` differ; ``differing_columns`` lists which. Null equals
    null and NaN equals NaN. The ``old`` and ``new`` structs hold each side's non-key columns.
    """

    def nest_values(df: DataFrame, side: str) -> DataFrame:
        value_cols = [name for name in df.columns if name not in key]
        return df.select(*columns(key), F.struct(*columns(value_cols)).alias(side))

    def comparable_value(side: str, name: str) -> Column:
        value = F.col(f"{side}.{quoted(name)}")
        return (
            F.array_sort(F.map_entries(value))
            if isinstance(new_df.schema[name].dataType, MapType)
            else value
        )

    joined_df = nest_values(old_df, "old").join(
        nest_values(new_df, "new"), list(key), "full"
    )
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    diff_names = [
        F.when(
            in_both
            & ~comparable_value("old", name).eqNullSafe(comparable_value("new", name)),
            name,
        )
        for name in compare_cols
    ]
    change_kind = (
        F.when(F.col("old").isNull(), ADDED)
        .when(F.col("new").isNull(), STALE)
        .when(F.size(DIFFERING_COLUMNS) > 0, CHANGED)
    )
    flagged_df = joined_df.withColumn(
        DIFFERING_COLUMNS, F.array_compact(F.array(*diff_names).cast("array<string>"))
    )
    return flagged_df.withColumn(CHANGE_KIND, change_kind).filter(
        column(CHANGE_KIND).isNotNull()
    )


def reconcile(
    source_df: DataFrame,
    destination_df: DataFrame,
    key: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys that are ``missing``, ``extra`` or ``different`` in the destination relative to the source."""
    finding = (
        F.when(F.col(CHANGE_KIND) == ADDED, "missing")
        .when(F.col(CHANGE_KIND) == STALE, "extra")
        .otherwise("different")
    )
    diff_df = diff_by_key(destination_df, source_df, key, compare_cols)
    return diff_df.select(*columns(key), finding.alias("finding"), DIFFERING_COLUMNS)
