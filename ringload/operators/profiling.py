"""Exact profiling reports that show the effect of exporting a dataset before the export runs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructField,
)
from pyspark.sql.window import Window

from ringload.functions.columns import any_null, column, columns
from ringload.functions.keys import FIXED_WIDTHS
from ringload.operators.upsert import simulate_export
from ringload.operators.validation import COLLECTION_TYPES, has_null_element
from ringload.plans.spec import TableSpec

_DECIMAL_BYTES = 16
# The store's default for how many tombstones a single read can scan before it logs a warning.
TOMBSTONE_WARN_THRESHOLD = 1_000


def column_profile(df: DataFrame) -> DataFrame:
    """Compute, in one pass, the per-column null counts and maximum sizes that could fail a load.

    ``inner_null_rows`` and ``max_elements`` apply to arrays and maps, ``max_bytes`` to string and binary
    columns; they are null for other types.
    """
    null_lit = F.lit(None)

    def profile_field(ordinal: int, field: StructField) -> Column:
        value = column(field.name)
        is_collection = isinstance(field.dataType, COLLECTION_TYPES)
        is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
        metrics = {
            "null_rows": F.count_if(value.isNull()),
            "inner_null_rows": (
                F.count_if(has_null_element(value, field.dataType))
                if is_collection
                else null_lit
            ),
            "max_bytes": (
                F.max(F.octet_length(value)) if is_string_or_binary else null_lit
            ),
            "max_elements": (
                F.max(F.when(value.isNotNull(), F.size(value)))
                if is_collection
                else null_lit
            ),
        }
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )

    profiles = F.array(
        *(profile_field(ordinal, field) for ordinal, field in enumerate(df.schema, 1))
    )
    return df.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def find_duplicate_keys(
    df: DataFrame, spec: TableSpec, timestamp_col: str
) -> DataFrame:
    """Return the primary keys with multiple rows, which an export would silently deduplicate.

    ``version_count`` is the number of distinct rows. ``tied_latest`` is true when several of them share
    the latest timestamp, so the timestamp alone does not determine which one is kept.
    """
    key_cols = columns(spec.primary_key)
    timestamp = column(timestamp_col)
    versions_df = df.groupBy(*columns(df.columns)).agg(F.count("*").alias("_rows"))
    timestamp_counts_df = versions_df.groupBy(*key_cols, timestamp).agg(
        F.sum("_rows").alias("_rows"), F.count("*").alias("_versions")
    )
    # max_by ignores null timestamps, so it returns null for a key whose timestamps are all null.
    latest_version_count = F.coalesce(
        F.max_by("_versions", timestamp), F.sum("_versions")
    )
    report_df = timestamp_counts_df.groupBy(*key_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_versions").alias("version_count"),
        F.max(timestamp).alias("latest_at"),
        (latest_version_count > 1).alias("tied_latest"),
    )
    return report_df.filter(F.col("row_count") > 1)


def compare_candidate_keys(
    df: DataFrame, candidates: Mapping[str, TableSpec]
) -> DataFrame:
    """Report the rejected rows, overwritten rows and partition statistics for each candidate primary key.

    Candidates over the same columns share one scan and one shuffle.
    """

    def profile_candidate(name: str, spec: TableSpec) -> DataFrame:
        key_counts_df = df.groupBy(*columns(sorted(spec.primary_key))).agg(
            F.count("*").alias("_rows")
        )
        partitions_df = key_counts_df.groupBy(
            any_null(spec.primary_key).alias("_null"), *columns(spec.partition_key)
        ).agg(F.count("*").alias("_keys"), F.sum("_rows").alias("_rows"))
        is_valid = ~F.col("_null")
        metrics = {
            "null_key_rows": F.sum(F.when(~is_valid, F.col("_rows"))),
            "table_rows": F.sum(F.when(is_valid, F.col("_keys"))),
            "overwritten_rows": F.sum(
                F.when(is_valid, F.col("_rows") - F.col("_keys"))
            ),
            "partition_count": F.count_if(is_valid),
            "max_partition_rows": F.max(F.when(is_valid, F.col("_keys"))),
        }
        metric_cols = (
            F.coalesce(metric, F.lit(0)).alias(label)
            for label, metric in metrics.items()
        )
        return partitions_df.agg(F.lit(name).alias("candidate"), *metric_cols)

    return reduce(
        DataFrame.unionByName,
        (profile_candidate(name, spec) for name, spec in candidates.items()),
    )


def tombstones(
    df: DataFrame,
    spec: TableSpec,
    order_by: Sequence[str] = (),
    warning_at: int = TOMBSTONE_WARN_THRESHOLD,
) -> DataFrame:
    """Count the tombstones that exporting the rows would create in each partition.

    Inserting a null deletes the cell, and inserting a list or map first deletes its previous contents. The
    tombstones remain for the table's GC grace period, and every read of the partition has to scan them.
    """
    value_fields = [field for field in df.schema if field.name not in spec.primary_key]
    scalar_cols = [
        field.name
        for field in value_fields
        if not isinstance(field.dataType, COLLECTION_TYPES)
    ]
    null_count = sum(
        (value.isNull().cast("int") for value in columns(scalar_cols)), F.lit(0)
    )
    exported_df = simulate_export(df, spec, order_by, keep=scalar_cols)
    partitions_df = exported_df.groupBy(*columns(spec.partition_key)).agg(
        F.count("*").alias("row_count"),
        F.sum(null_count).alias("null_cells"),
        (F.count("*") * (len(value_fields) - len(scalar_cols))).alias(
            "replaced_collections"
        ),
    )
    tombstone_count = F.col("null_cells") + F.col("replaced_collections")
    return partitions_df.withColumns(
        {"tombstones": tombstone_count, "over_warning": tombstone_count > warning_at}
    )


def payload_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's stored size in bytes, excluding overhead. Fixed-width values count even when null."""
    if isinstance(data_type, MapType):
        key_bytes = payload_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + payload_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, StringType):
            return payload_bytes(F.concat_ws("", value), StringType())
        zero = F.lit(0).cast("long")
        total = F.aggregate(
            value,
            zero,
            lambda acc, element: acc + payload_bytes(element, data_type.elementType),
        )
        return F.coalesce(total, zero)
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long")
    width = (
        _DECIMAL_BYTES
        if isinstance(data_type, DecimalType)
        else FIXED_WIDTHS[type(data_type)]
    )
    return F.lit(width).cast("long")


def find_largest_partitions(df: DataFrame, spec: TableSpec, n: int) -> DataFrame:
    """Return the ``n`` largest partitions by bytes, breaking ties by ascending key. Requires one row per key.

    The partition key is stored once per partition and is not counted. ``byte_share`` is the partition's
    fraction of the table's total size.
    """
    key_cols = columns(spec.partition_key)
    fields = [field for field in df.schema if field.name not in spec.partition_key]
    row_bytes = sum(
        (payload_bytes(column(field.name), field.dataType) for field in fields),
        F.lit(0),
    )
    # The empty grouping set adds a grand total row, which sorts first so the limit retains it.
    sizes_df = (
        df.select(*key_cols, row_bytes.alias("_bytes"))
        .groupingSets([key_cols, []], *key_cols)
        .agg(
            (F.grouping_id() > 0).alias("_total"),
            F.count("*").alias("row_count"),
            F.sum("_bytes").alias("payload_bytes"),
        )
    )
    sort_order = [F.desc("_total"), F.desc("payload_bytes"), *key_cols]
    rank_window = Window.orderBy(*sort_order)
    ranked_df = (
        sizes_df.orderBy(*sort_order)
        .limit(n + 1)
        .withColumns(
            {
                "size_rank": F.row_number().over(rank_window) - 1,
                "byte_share": F.try_divide(
                    F.col("payload_bytes"), F.first("payload_bytes").over(rank_window)
                ),
            }
        )
    )
    return ranked_df.filter(~F.col("_total")).select(
        *key_cols, "size_rank", "row_count", "payload_bytes", "byte_share"
    )
