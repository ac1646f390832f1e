"""Deterministic sampling of whole partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringload.functions.tokens import TOKEN, token_range, with_token


def sample_partitions(
    df: DataFrame, partition_key: Sequence[str], num_ranges: int
) -> DataFrame:
    """Return the rows whose token falls in the first of ``num_ranges`` token ranges, without a shuffle.

    Selection depends only on the partition key, so datasets that share a key sample the same partitions.
    """
    return (
        with_token(df, partition_key)
        .filter(token_range(F.col(TOKEN), num_ranges) == 0)
        .drop(TOKEN)
    )
