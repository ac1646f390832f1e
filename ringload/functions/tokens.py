"""Compute partition tokens, which locate each partition on the store's signed 64-bit token ring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ringload.functions.columns import column, once
from ringload.functions.keys import FIXED_WIDTHS, MAX_KEY_BYTES, key_bits, key_bytes
from ringload.functions.murmur import hash_keys, short_key_hash_projections

TOKEN = "token"
RANGE_ID = "range_id"
MIN_TOKEN = -(2**63)
MAX_TOKEN = 2**63 - 1

_HASH, _HELPER = "_hash", "_hash_helper"


def with_token(df: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Add a ``token`` column, which is null where the key is null, empty or too long for the store.

    Serialization depends on the key's type, so ``int`` 1 and ``bigint`` 1 have different tokens. A single
    fixed-width key is hashed in the JVM; string, binary and composite keys use one Arrow UDF pass.
    """
    first_field = df.schema[partition_key[0]]
    width = FIXED_WIDTHS.get(type(first_field.dataType))
    if width and len(partition_key) == 1:
        # Without once(), Catalyst would inline a constant key into every reference in every projection.
        hashed_df = df.withColumn(
            _HASH, once(key_bits(column(first_field.name), first_field.dataType))
        )
        for projection in short_key_hash_projections(width, _HASH, _HELPER):
            hashed_df = hashed_df.withColumns(
                {name: F.expr(sql) for name, sql in projection.items()}
            )
    else:
        serialized_key = key_bytes(df.schema, partition_key)
        valid_key = F.when(
            F.octet_length(serialized_key).between(1, MAX_KEY_BYTES), serialized_key
        )
        hashed_df = df.withColumn(_HASH, F.arrow_udf(hash_keys, LongType())(valid_key))
    # MIN_TOKEN is reserved for the start of the ring and is never assigned to a partition.
    token = F.when(F.col(_HASH) == MIN_TOKEN, MAX_TOKEN).otherwise(F.col(_HASH))
    return hashed_df.withColumn(TOKEN, once(token)).drop(_HASH, _HELPER)


def token_range(token: Column, ranges: int) -> Column:
    """Return the zero-based index of the token's range when the ring is split into ``ranges`` equal ranges.

    Computes ``floor((token + 2^63) * ranges / 2^64)`` in exact integer arithmetic, because doubles would
    assign tokens near a boundary to the wrong range.
    """
    if not 1 <= ranges < 2**31:
        raise ValueError(
            f"the number of ranges must be a positive 32-bit integer, not {ranges}"
        )
    high_bits = F.shiftright(token, 32) + 2**31
    low_bits = token.bitwiseAND(2**32 - 1)
    return F.shiftright(
        high_bits * ranges + F.shiftright(low_bits * ranges, 32), 32
    ).cast("int")
