"""Keep rejected and accepted rows in the same export plan, so both need only one scan and one write.

If a DataFrame has a ``reject_reason`` column, rows with a non-null reason pass through every step unchanged and are
written to a separate directory. Without that column, all rows are treated as loadable.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.operators.conform import truncate_timestamps
from ringload.operators.upsert import INPUT_ROWS, comparable_row, latest_by_key
from ringload.operators.validation import REJECT_REASON, reject_reason
from ringload.plans.spec import TableSpec

# The ``range_id`` under which rejects are written.
REJECTS_PARTITION = -1

_REJECT_DISCRIMINATOR = "_apart"


def with_reject_reason(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a ``reject_reason`` column, which is null for loadable rows."""
    return df.withColumn(REJECT_REASON, reject_reason(df.schema, spec))


def is_rejected(df: DataFrame) -> Column:
    return (
        F.col(REJECT_REASON).isNotNull()
        if REJECT_REASON in df.columns
        else F.lit(False)
    )


def truncate_accepted_timestamps(df: DataFrame, col_names: Sequence[str]) -> DataFrame:
    """Truncate timestamps in the given columns to milliseconds, leaving rejected rows unchanged."""
    return truncate_timestamps(df, col_names, unless=is_rejected(df))


def deduplicate_accepted(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], in_place: bool = False
) -> DataFrame:
    """Deduplicate accepted rows with :func:`latest_by_key`, adding ``_input_rows``, and keep every rejected row.

    Args:
        in_place: whether ``df`` is already partitioned by a subset of the ``key`` columns, so no shuffle follows.
    """
    if REJECT_REASON not in df.columns:
        return latest_by_key(df, key, order_by, count_rows=True)
    # Shuffle keys must be deterministic across task retries, and monotonically_increasing_id is not. When shuffling,
    # identical rejects within a task are therefore collapsed into one row and exploded again afterwards.
    content_key = F.struct(
        F.spark_partition_id(), comparable_row(df.schema, df.columns)
    )
    discriminator = F.when(
        is_rejected(df), F.monotonically_increasing_id() if in_place else content_key
    )
    deduplicated_df = latest_by_key(
        df.withColumn(_REJECT_DISCRIMINATOR, discriminator),
        [*key, _REJECT_DISCRIMINATOR],
        order_by,
        count_rows=True,
    )
    if not in_place:
        repeat_count = F.when(is_rejected(df), F.col(INPUT_ROWS).cast("int")).otherwise(
            1
        )
        deduplicated_df = deduplicated_df.withColumn(
            _REJECT_DISCRIMINATOR,
            F.explode_outer(F.array_repeat(F.lit(True), repeat_count)),
        )
    return deduplicated_df.drop(_REJECT_DISCRIMINATOR)
