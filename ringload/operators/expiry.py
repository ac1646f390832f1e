"""Time to live (TTL): determine which writes are live at a given time, and when they expire.

The store uses whole seconds: a write expires ``ttl_seconds`` after its timestamp floored to a second.
A TTL that is None, zero or negative never expires. The as-of time is always passed in, never read from the clock.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ringload.functions.columns import column, columns
from ringload.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    to_epoch_seconds,
    floor_div,
    from_epoch_micros,
    utc_date,
)
from ringload.operators.upsert import latest_by_key, merge_cells
from ringload.plans.spec import TableSpec


def expire_rows(
    df: DataFrame, write_time_col: str, ttl_seconds: int | None, as_of: datetime
) -> DataFrame:
    """Keep the rows that expire strictly after ``as_of``. Rows with a null write time count as never written."""
    if not has_ttl(ttl_seconds):
        return df.filter(column(write_time_col).isNotNull())
    # Compare against a literal so that predicate pushdown can skip whole files.
    cutoff_micros = F.lit(
        (to_epoch_seconds(as_of) - ttl_seconds + 1) * MICROS_PER_SECOND
    )
    return df.filter(
        column(write_time_col)
        >= from_epoch_micros(cutoff_micros, df.schema[write_time_col].dataType)
    )


def live_rows(
    df: DataFrame,
    spec: TableSpec,
    write_time_col: str,
    as_of: datetime,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return a snapshot of the table at ``as_of``, with ``expires_at`` and ``seconds_left`` added.

    Keeps the latest write per key, breaking ties by the greatest ``order_by``. The latest write is
    also the last to expire, so expired writes can be dropped before the shuffle.
    """
    live_df = expire_rows(df, write_time_col, spec.ttl_seconds, as_of)
    latest_df = latest_by_key(live_df, spec.primary_key, [write_time_col, *order_by])
    time_type = df.schema[write_time_col].dataType
    ttl = F.lit(spec.ttl_seconds if has_ttl(spec.ttl_seconds) else None).cast("long")
    expiry_seconds = (
        floor_div(epoch_micros(column(write_time_col), time_type), MICROS_PER_SECOND)
        + ttl
    )
    return latest_df.withColumns(
        {
            "expires_at": from_epoch_micros(
                expiry_seconds * MICROS_PER_SECOND, time_type
            ),
            "seconds_left": expiry_seconds - to_epoch_seconds(as_of),
        }
    )


def live_cells(
    writes: Sequence[DataFrame], spec: TableSpec, write_time_col: str, as_of: datetime
) -> DataFrame:
    """Like :func:`live_rows`, but for partial writes: each column expires based on its own latest write.

    A key is kept as long as any of its writes is live, even if all its values are null.
    """
    live_writes = [
        expire_rows(df, write_time_col, spec.ttl_seconds, as_of) for df in writes
    ]
    return merge_cells(live_writes, spec.primary_key, write_time_col)


def expiry_schedule(df: DataFrame, spec: TableSpec, write_time_col: str) -> DataFrame:
    """Count the keys and whole partitions that expire on each UTC day if the table is never refreshed."""
    if not has_ttl(spec.ttl_seconds):
        raise ValueError(f"{spec.qualified_name} has no time to live")
    time_type = df.schema[write_time_col].dataType
    expires_at = from_epoch_micros(
        epoch_micros(F.max(column(write_time_col)), time_type) + _ttl_micros(spec),
        time_type,
    )
    written_df = df.filter(column(write_time_col).isNotNull())
    key_expiry_df = written_df.groupBy(*columns(spec.primary_key)).agg(
        utc_date(expires_at, time_type).alias("expiry_day")
    )

    # Both windows hold one row per calendar day, regardless of how many keys a partition has.
    partition_cols = columns(spec.partition_key)
    is_last_day = F.col("expiry_day") == F.max("expiry_day").over(
        Window.partitionBy(*partition_cols)
    )
    partition_days_df = key_expiry_df.groupBy(*partition_cols, "expiry_day").agg(
        F.count("*").alias("_keys")
    )
    daily_df = (
        partition_days_df.withColumn("_last", is_last_day)
        .groupBy("expiry_day")
        .agg(
            F.sum("_keys").alias("expiring_rows"),
            F.count_if("_last").alias("emptied_partitions"),
        )
    )
    rows_at_day_start = F.sum("expiring_rows").over(
        Window.orderBy(F.desc("expiry_day"))
    )
    return daily_df.withColumn("rows_left", rows_at_day_start - F.col("expiring_rows"))


def has_ttl(ttl_seconds: int | None) -> bool:
    """Return whether rows ever expire under this TTL."""
    return ttl_seconds is not None and ttl_seconds > 0


def _ttl_micros(spec: TableSpec) -> int:
    return spec.ttl_seconds * MICROS_PER_SECOND
