"""Audit a series of exports to one table.

The per-key windows run over one row per key and export, so their size is bounded by the number of
exports and is unaffected by key skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import any_of, column, columns


def change_counts(
    initial_df: DataFrame,
    exports_df: DataFrame,
    key: Sequence[str],
    export_col: str,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Count the keys that each export inserted, changed, blanked or rewrote unchanged, and the resulting table size.

    Args:
        initial_df: the table before the first export, one row per key.
        exports_df: one row per key and export.
        export_col: the column that identifies and orders the exports; never null.
        compare_cols: the columns that the exports overwrite. A key is blanked if a null replaces a value.
    """
    values = F.struct(*columns(compare_cols)).alias("_values")
    writes_df = exports_df.select(
        *columns(key), column(export_col), values
    ).unionByName(initial_df.select(*columns(key), values), allowMissingColumns=True)
    # The initial rows have a null export column, so they sort first.
    lagged_values = F.lag("_values").over(
        Window.partitionBy(*columns(key)).orderBy(column(export_col))
    )
    current = F.col("_values")
    previous = F.col("_before")
    is_blanked = any_of(
        current[name].isNull() & previous[name].isNotNull() for name in compare_cols
    )
    counts_df = (
        writes_df.withColumn("_before", lagged_values)
        .groupBy(column(export_col))
        .agg(
            F.count_if(previous.isNull()).alias("inserted_keys"),
            F.count_if(current != previous).alias("changed_keys"),
            F.count_if(current == previous).alias("unchanged_keys"),
            F.count_if(is_blanked).alias("blanked_keys"),
        )
    )
    table_rows = F.sum("inserted_keys").over(Window.orderBy(column(export_col)))
    return counts_df.withColumn("table_rows", table_rows).filter(
        column(export_col).isNotNull()
    )


def find_stale_overwrites(
    df: DataFrame, key: Sequence[str], export_col: str, changed_at_col: str
) -> DataFrame:
    """Return the (key, export) pairs where a later export overwrote the key's row with an older version.

    ``replaced_export`` and ``replaced_at`` describe the row from the most recent earlier export containing
    the key. A row with a null timestamp is considered neither older nor newer.
    """
    versions_df = df.groupBy(*columns(key), column(export_col)).agg(
        F.max(column(changed_at_col)).alias(changed_at_col)
    )
    export_window = Window.partitionBy(*columns(key)).orderBy(column(export_col))
    lag_cols = {"replaced_export": export_col, "replaced_at": changed_at_col}
    lagged_df = versions_df.withColumns(
        {
            name: F.lag(column(source)).over(export_window)
            for name, source in lag_cols.items()
        }
    )
    return lagged_df.filter(column(changed_at_col) < F.col("replaced_at"))
