"""Prepare embedding tables for search: keep one usable vector per id and group duplicates under one node."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import column


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has only finite components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def is_usable(vector: Column) -> Column:
    """Return whether the vector is non-null, non-zero, and has only finite components."""
    return is_finite(vector) & F.exists(vector, lambda value: value != 0)


def to_fixed_point(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Convert each component to ``floor(scale * x)`` as an int64.

    Raises ``OverflowError`` unless every resulting norm is below 2^30, which keeps dot products and distances
    within 64 bits.
    """
    floored = np.floor(vectors.astype(np.float64) * scale)
    if (
        np.linalg.norm(floored.clip(-(2.0**30), 2.0**30), axis=1).max(initial=0)
        >= 2**30
    ):
        raise OverflowError(
            f"at the scale {scale}, a vector is too long for 64-bit arithmetic; choose a smaller one"
        )
    return floored.astype(np.int64)


def deduplicate_by_id(
    embeddings: DataFrame, id_col: str, vector_col: str, *extra_cols: Column
) -> DataFrame:
    """Return one row per non-null id, with ``id``, ``vector`` (null if unusable) and ``extra_cols``.

    Among rows with the same id, the one with the smallest usable vector is preferred.
    """
    usable = is_usable(column(vector_col))
    row = F.struct(
        (~usable).alias("unusable"),
        F.when(usable, column(vector_col)).alias("vector"),
        *extra_cols,
    )
    keyed_df = embeddings.select(
        column(id_col).cast("long").alias("id"), row.alias("row")
    ).filter("id is not null")
    return (
        keyed_df.groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
        .drop("unusable")
    )


def group_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Group rows by ``key_cols`` and add each group's smallest id as ``node`` and its row count as ``copies``."""
    # Two hashes form a 96-bit key, which is cheaper to shuffle than the vectors.
    keyed_df = df.withColumns(
        {"key": F.xxhash64(*key_cols), "check": F.hash(*key_cols)}
    )
    nodes = keyed_df.groupBy("key", "check").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    return keyed_df.join(nodes, ["key", "check"]).drop("key", "check")
