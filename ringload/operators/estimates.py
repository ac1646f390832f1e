"""Cheap estimates for planning an export. Each uses a fixed-size sketch and documents its error bound.

Input sketches are merged in two stages, so that no single task receives a sketch from every file.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import any_null, columns
from ringload.functions.tokens import TOKEN
from ringload.plans.spec import TableSpec
from ringload.sources.local import create_local_dataframe

# Theta sketches of 2^14 entries: exact below that, otherwise within about 0.8% (one standard error).
_DISTINCT_LOG_ENTRIES = 14
# Partition size quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# KLL sketches of this size preserve exact token values and have a rank error within 0.0005 at 99% confidence.
_TOKEN_SKETCH_SIZE = 8192
_MERGE_GROUPS = 256


def estimate_table_size(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row with the exact count of rows with a non-null key, and their estimated partition and key counts.

    Keys are not shuffled, and the estimates are unaffected by row order or duplicates.
    """
    keys = {"est_partitions": spec.partition_key, "est_table_rows": spec.primary_key}
    sketches = (
        F.theta_sketch_agg(F.xxhash64(*columns(key)), _DISTINCT_LOG_ENTRIES).alias(name)
        for name, key in keys.items()
    )
    keyed_df = df.filter(~any_null(spec.primary_key))
    partial_df = keyed_df.groupBy(_merge_group()).agg(
        F.count("*").alias("_rows"), *sketches
    )
    estimates = (
        F.theta_sketch_estimate(F.theta_union_agg(name, _DISTINCT_LOG_ENTRIES)).alias(
            name
        )
        for name in keys
    )
    return partial_df.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("keyed_rows"), *estimates
    )


def partition_size_quantiles(
    df: DataFrame, spec: TableSpec, quantiles: Sequence[float]
) -> DataFrame:
    """Estimate quantiles of distinct keys per partition, with a rank error of at most 0.0001; 1.0 is the maximum."""
    keys_df = (
        df.filter(~any_null(spec.primary_key))
        .select(*columns(spec.primary_key))
        .distinct()
    )
    sizes_df = keys_df.groupBy(*columns(spec.partition_key)).agg(
        F.count("*").alias("_size")
    )
    num_groups = min(
        _MERGE_GROUPS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    summary_df = (
        sizes_df.select("_size")
        .repartition(num_groups)
        .agg(
            F.percentile_approx("_size", list(quantiles), _QUANTILE_ACCURACY).alias(
                "_sizes"
            ),
            F.max("_size").alias("_greatest"),
            F.count("*").alias("partition_count"),
        )
    )
    exploded_df = summary_df.select(
        F.posexplode("_sizes").alias("_place", "_size"), "_greatest", "partition_count"
    )
    quantile = F.lit([float(q) for q in quantiles])[F.col("_place")]
    size = F.when(quantile >= 1, F.col("_greatest")).otherwise(F.col("_size"))
    return exploded_df.select(
        quantile.alias("quantile"), size.alias("partition_rows"), "partition_count"
    )


def find_heavy_hitters(
    df: DataFrame, col_names: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find the values that make up at least ``min_fraction`` of each column's non-null rows, in one pass.

    A frequent-items sketch counts each value to within a fifth of ``min_fraction``, for any row order. Every
    value at or above ``min_fraction`` is reported and none below half of it. The columns must have the same type.
    """
    if not 0.001 <= min_fraction <= 1:
        raise ValueError(f"the share must be between 0.001 and 1, not {min_fraction}")
    # The sketch's count error is at most 3.5 * total rows / tracked items.
    max_tracked = int(20 / min_fraction)
    top_k = int(2 / min_fraction)
    unpivoted_df = df.unpivot([], columns(col_names), "key_column", "key_value").filter(
        F.col("key_value").isNotNull()
    )
    partial_df = unpivoted_df.groupBy("key_column", _merge_group()).agg(
        F.expr(f"approx_top_k_accumulate(key_value, {max_tracked})").alias("_sketch"),
        F.count("*").alias("_rows"),
    )
    top_values = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(_sketch, {max_tracked}), {top_k})"
    )
    merged_df = partial_df.groupBy("key_column").agg(
        top_values.alias("_top"), F.sum("_rows").alias("total_rows")
    )
    counts_df = merged_df.select(
        "key_column", F.inline("_top").alias("key_value", "est_rows"), "total_rows"
    )
    return counts_df.filter(
        F.col("est_rows") >= 0.75 * min_fraction * F.col("total_rows")
    )


def balanced_splits(df: DataFrame, num_ranges: int) -> DataFrame:
    """Return the ``num_ranges - 1`` split tokens that divide rows by ``token`` into ranges of about equal row count.

    Each range includes its end token, so no partition is split, and a hot partition can make adjacent
    splits equal. The first pass sketches the quantiles; the second computes the exact cumulative row count
    at each split. Only a few numbers per range are collected to the driver.
    """
    tokens_df = df.select(TOKEN).filter(F.col(TOKEN).isNotNull())
    partial_df = tokens_df.groupBy(_merge_group()).agg(
        F.kll_sketch_agg_bigint(TOKEN, _TOKEN_SKETCH_SIZE).alias("_sketch")
    )
    probabilities = F.lit([split / num_ranges for split in range(1, num_ranges)]).cast(
        "array<double>"
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        F.kll_merge_agg_bigint("_sketch", _TOKEN_SKETCH_SIZE), probabilities
    )
    split_tokens = partial_df.agg(F.when(F.count("*") > 0, quantiles)).first()[0] or []

    bounds = sorted(set(split_tokens))
    counts = (
        dict(
            tokens_df.groupBy(_count_below(F.col(TOKEN), bounds).alias("_stretch"))
            .count()
            .collect()
        )
        if bounds
        else {}
    )
    cumulative_counts = dict(
        zip(bounds, accumulate(counts[bucket] for bucket in range(len(bounds))))
    )
    splits = [
        (split_no, token, cumulative_counts[token], sum(counts.values()))
        for split_no, token in enumerate(split_tokens, 1)
    ]
    return create_local_dataframe(
        df.sparkSession,
        splits,
        "split_no int, split_token long, rows_through long, total_rows long",
    )


def _merge_group() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_group")


def _count_below(value: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    """Count the ascending ``bounds`` that are less than ``value``, using binary search."""
    if not bounds:
        return F.lit(offset)
    middle = len(bounds) // 2
    lower = _count_below(value, bounds[:middle], offset)
    upper = _count_below(value, bounds[middle + 1 :], offset + middle + 1)
    return F.when(value <= bounds[middle], lower).otherwise(upper)
