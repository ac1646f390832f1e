"""Join a large, skewed DataFrame with lookup tables that have one row per key."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from ringload.functions.columns import column, columns
from ringload.operators.estimates import find_heavy_hitters
from ringload.sources.local import create_local_dataframe

BROADCAST_BYTES = 64 * 2**20
# A hash table cannot spill, so a shuffle hash join is used only up to this build-side size per partition.
_HASH_JOIN_PARTITION_BYTES = 32 * 2**20
# Keys with at least this fraction of the rows are salted. There can be about a thousand of them at most.
_HOT_KEY_FRACTION = 0.001
_SALT, _SALTS = "_salt", "_salts"
# Overhead in bytes per hash table row and per value, on top of the size of the row's string representation.
ROW_OVERHEAD, _VALUE_OVERHEAD = 48, 32


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a conservative estimate of each row's size in bytes when broadcast."""
    row_string = F.struct(*columns(df.columns)).cast("string")
    return (
        F.octet_length(row_string).cast("long")
        + ROW_OVERHEAD
        + _VALUE_OVERHEAD * len(df.columns)
    )


def join_lookup_tables(
    df: DataFrame, tables_by_key: Mapping[str, DataFrame], row_bytes: int
) -> DataFrame:
    """Left join each lookup table, using its key in ``tables_by_key`` as the join key.

    A table is broadcast if its row count shows that it fits in 64 MiB. Larger tables use a salted shuffle
    join that spreads each hot key across tasks in proportion to its row count. Adaptive query execution
    alone is not enough: it measures compressed bytes, so it misses a hot key with many similar rows.
    If the table is small enough per partition, a shuffle hash join avoids sorting the input.

    Args:
        row_bytes: an upper bound on the mean row size of any of the lookup tables.
    """
    joined_df = df
    for key, table in tables_by_key.items():
        table_bytes = table.count() * row_bytes
        if table_bytes <= BROADCAST_BYTES:
            joined_df = joined_df.join(F.broadcast(table), key, "left")
        else:
            joined_df = _salted_join(joined_df, table, key, df, table_bytes)
    lookup_cols = [
        name
        for key, table in tables_by_key.items()
        for name in table.columns
        if name != key
    ]
    return joined_df.select(*columns([*df.columns, *lookup_cols]))


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    skew_source_df: DataFrame,
    table_bytes: int,
) -> DataFrame:
    spark = df.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Collect to the driver so that both sides of the join are guaranteed to use the same estimates.
    hot_keys = find_heavy_hitters(skew_source_df, [key], _HOT_KEY_FRACTION).collect()
    salt_counts = [
        (row.key_value, math.ceil(2 * num_partitions * row.est_rows / row.total_rows))
        for row in hot_keys
    ]
    schema = StructType([df.schema[key]]).add(_SALTS, IntegerType())
    salt_counts_df = F.broadcast(create_local_dataframe(spark, salt_counts, schema))

    # Derive the salt from the partition ID rather than the row's contents, so that duplicate rows are spread too.
    num_salts = F.coalesce(
        F.col(_SALTS), F.when(column(key).isNull(), num_partitions).otherwise(1)
    )
    salted_df = (
        df.join(salt_counts_df, key, "left")
        .withColumn(_SALT, F.spark_partition_id() % num_salts)
        .drop(_SALTS)
    )
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1)
    )
    replicated_df = (
        table.join(salt_counts_df, key, "left")
        .withColumn(_SALT, exploded_salt)
        .drop(_SALTS)
    )
    if table_bytes <= num_partitions * _HASH_JOIN_PARTITION_BYTES:
        replicated_df = replicated_df.hint("shuffle_hash")
    return salted_df.join(replicated_df, [key, _SALT], "left").drop(_SALT)
