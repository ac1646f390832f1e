import random
import struct
from datetime import date, datetime

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringload.functions.keys import key_bytes, key_length
from ringload.functions.murmur import hash_keys
from ringload.functions.tokens import MAX_TOKEN, MIN_TOKEN, token_range, with_token
from ringload.operators.sampling import sample_partitions
from ringload.sources.local import create_local_dataframe
from tests import plain
from tests.support import collect_dicts, get_physical_plan

KNOWN_TOKENS = {
    "00000001": -4069959284402364209,
    "00000002": -3248873570005575792,
    "00000003": 9010454139840013625,
    "00000080": -9081975895656599623,
    "ffffffff": 7297452126230313552,
    "0000000000000000": 2945182322382062539,
    "0000000000000001": 6292367497774912474,
    b"123".hex(): -7468325962851647638,
    "é".encode().hex(): 5461403030378599040,
    b"0123456789abcdef".hex(): 5467490433528156583,
    b"0123456789abcdefg".hex(): -8200385122730116642,
    "fe" * 8: -8927430733708461935,
    "00ff10fa99" * 10: 5837342703291459765,
    "0004000000010000016100": 6516349416904725244,
}


def _sample_integers(bits):
    rng, bound = random.Random(bits), 2 ** (bits - 1)
    return [
        0,
        1,
        -1,
        127,
        -128,
        bound - 1,
        -bound,
        *(rng.randrange(-bound, bound) for _ in range(300)),
    ]


def _to_epoch_millis(timestamp):
    return (timestamp - datetime(1970, 1, 1)) // (
        datetime(1970, 1, 1, microsecond=1000) - datetime(1970, 1, 1)
    )


KEY_CASES_BY_TYPE = {
    "tinyint": (_sample_integers(8), lambda value: struct.pack(">b", value)),
    "smallint": (_sample_integers(16), lambda value: struct.pack(">h", value)),
    "int": (_sample_integers(32), lambda value: struct.pack(">i", value)),
    "bigint": (_sample_integers(64), lambda value: struct.pack(">q", value)),
    "boolean": ([True, False], lambda value: bytes([value])),
    "float": (
        [0.0, -0.0, 2.5, -(2.0**-140), float("inf")],
        lambda value: struct.pack(">f", value),
    ),
    "double": (
        [0.0, -0.0, 0.1, 5e-324, -1e300],
        lambda value: struct.pack(">d", value),
    ),
    "date": (
        [date(1969, 12, 31), date(1970, 1, 1), date(1, 1, 1), date(2025, 3, 9)],
        lambda value: struct.pack(">I", (value - date(1970, 1, 1)).days + 2**31),
    ),
    "timestamp_ntz": (
        [
            datetime(1969, 12, 31, 23, 59, 59, 999_500),
            datetime(2025, 3, 9, 2, 30, 0, 123_999),
            datetime(1500, 1, 1),
        ],
        lambda value: struct.pack(">q", _to_epoch_millis(value)),
    ),
    "string": (["a", " ", "é", "ネル🧩" * 9, "x" * 65_535], str.encode),
    "binary": ([b"\x00", b"\xff" * 15, b"\x80" * 16, b"\xfe" * 33], bytes),
}


def test_known_tokens():
    keys = [bytes.fromhex(hex_key) for hex_key in KNOWN_TOKENS]
    assert hash_keys(pa.array(keys)).to_pylist() == list(KNOWN_TOKENS.values())
    assert [plain.token(key) for key in keys] == list(KNOWN_TOKENS.values())


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.binary(max_size=100), max_size=30), st.integers(0, 3))
def test_vectorized_hash_matches_scalar_reference(keys, offset):
    batch = pa.array(keys, pa.binary()).slice(min(offset, len(keys)))
    assert hash_keys(batch).to_pylist() == [
        None if key is None else plain.token(key) for key in keys[offset:]
    ]


@pytest.mark.parametrize("kind", KEY_CASES_BY_TYPE)
def test_serialization_and_token_for_each_key_type(spark, kind):
    values, serialize = KEY_CASES_BY_TYPE[kind]
    df = create_local_dataframe(
        spark, enumerate([*values, None]), f"place int, key {kind}"
    )
    result_df = with_token(
        df.withColumn("bytes", key_bytes(df.schema, ["key"])), ["key"]
    )
    expected = [
        (serialize(value), plain.token(serialize(value))) for value in values
    ] + [(None, None)]
    assert [
        (row["bytes"], row["token"])
        for row in collect_dicts(result_df.orderBy("place"))
    ] == expected


def test_timestamp_and_timestamp_ntz_have_the_same_token(spark):
    df = spark.sql(
        "SELECT TIMESTAMP '2025-03-09 02:30:00.0015Z' AS zoned, TIMESTAMP_NTZ '2025-03-09 02:30:00.001' AS plain"
    )
    assert (
        with_token(df, ["zoned"]).first().token
        == with_token(df, ["plain"]).first().token
    )


def test_composite_keys(spark):
    texts = ["a", "", None, "x" * 65_525, "x" * 65_526]
    df = create_local_dataframe(
        spark, [(1, text) for text in texts], "n int, text string"
    )
    result_df = with_token(
        df.withColumn("length", key_length(df.schema, ["n", "text"])), ["n", "text"]
    )
    tokens_by_length = {row.length: row.token for row in result_df.collect()}
    assert tokens_by_length[11] == 6516349416904725244
    assert tokens_by_length[10] == plain.token(bytes.fromhex("00040000000100000000"))
    assert tokens_by_length[65_535] is not None
    assert tokens_by_length[65_536] is None and tokens_by_length[None] is None


def test_empty_and_oversized_keys_have_null_token(spark):
    df = create_local_dataframe(spark, [("",), ("é" * 32_768,)], "key string")
    assert [row.token for row in with_token(df, ["key"]).collect()] == [None, None]


@pytest.mark.parametrize("ranges", [1, 4, 12, 1_000_003, 2**31 - 1])
def test_token_range_is_exact_at_boundaries(spark, ranges):
    range_indices = [
        index for index in {1, ranges // 2, ranges - 1} if 0 < index < ranges
    ]
    start_tokens = [-(-index * 2**64 // ranges) + MIN_TOKEN for index in range_indices]
    tokens = [
        MIN_TOKEN,
        -1,
        0,
        MAX_TOKEN,
        *start_tokens,
        *(start - 1 for start in start_tokens),
    ]
    result_df = create_local_dataframe(spark, zip(tokens), "token long").select(
        "token", token_range(F.col("token"), ranges)
    )
    assert dict(result_df.collect()) == {
        token: (token + 2**63) * ranges // 2**64 for token in tokens
    }


def test_fixed_width_keys_avoid_python_udf_and_filters_do_not_duplicate_hash_expression(
    spark,
):
    hashed_df = with_token(spark.range(10), ["id"])
    plan = get_physical_plan(hashed_df.filter("token < 0"))
    assert "Python" not in plan
    assert len(plan) < len(get_physical_plan(hashed_df)) + 200


def test_constant_key_does_not_inflate_plan_size(spark):
    hashed_df = with_token(spark.range(3).withColumn("key", F.lit(1)), ["key"])
    assert (
        len(get_physical_plan(hashed_df))
        < len(get_physical_plan(with_token(spark.range(3), ["id"]))) + 1000
    )
    assert {row.token for row in hashed_df.collect()} == {KNOWN_TOKENS["00000001"]}


def test_sampling_selects_whole_partitions_by_token(spark):
    df = spark.range(600).select((F.col("id") % 200).alias("user"), "id")
    sampled_users = {
        user for user in range(200) if plain.long_token(user) < MIN_TOKEN + 2**61
    }
    assert {row.id for row in sample_partitions(df, ["user"], 8).collect()} == {
        row_id for row_id in range(600) if row_id % 200 in sampled_users
    }
