from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ringload import SchemaError, TableSpec
from ringload.operators.conform import (
    to_utc_timestamps,
    conform_columns,
    truncate_timestamps,
    restore_from_json,
    store_as_json,
)
from ringload.operators.validation import (
    REJECT_REASON,
    filter_loadable_rows,
    repair_rejects,
    split_rejects,
)
from ringload.sources.local import create_local_dataframe
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples

SPEC = TableSpec("ks", "t", ["k"], ["c"])
SCHEMA = "k string, c int, note string, tags array<string>, grid array<array<string>>"
# Synthetic rows covering each kind of validation failure, paired with the expected reject reason (None if valid).
CASES = [
    (("a", 1, "ok", [], []), None),
    ((" ", 1, "", [""], [[]]), None),
    (("a", 2, None, None, None), None),
    (("é" * 32_767 + "x", 1, "x", [], []), None),
    ((None, 1, "x", [None], []), "null_key"),
    (("", None, "x", [], []), "null_key"),
    (("", 1, "x", [None], []), "empty_partition_key"),
    (("é" * 32_768, 1, "x", [], []), "key_too_long"),
    (("b", 1, "x", ["x", None, "x"], None), "null_element"),
    (("b", 2, "x", None, [["x"], None]), "null_element"),
    (("b", 3, "x", [], [[None], ["y", None]]), "null_element"),
]


def _make_cases_df(spark):
    return spark.createDataFrame([row for row, _ in CASES] * 2, SCHEMA)


def test_split_rejects_assigns_first_matching_reason_and_preserves_all_rows(spark):
    df = _make_cases_df(spark)
    accepted_df, rejected_df = split_rejects(df, SPEC)
    expected = [
        dict(zip([*df.columns, REJECT_REASON], [*row, reason])) for row, reason in CASES
    ] * 2
    assert_same_rows(
        accepted_df.unionByName(rejected_df, allowMissingColumns=True), expected
    )


def test_strict_mode_rejects_null_strings_and_arrays_but_allows_null_numbers(spark):
    rows = [(1, "", [], None), (2, None, [], 1.0), (3, "x", None, 1.0)]
    df = spark.createDataFrame(
        rows, "id int, text string, tags array<string>, n double"
    )
    accepted_df, rejected_df = split_rejects(
        df, TableSpec("ks", "t", ["id"]), strict=True
    )
    assert [row.id for row in accepted_df.collect()] == [1]
    assert collect_sorted_tuples(rejected_df.select("id", REJECT_REASON)) == [
        (2, "null_value"),
        (3, "null_value"),
    ]


def test_schema_error_names_missing_key_column(spark):
    with pytest.raises(SchemaError, match="'c'"):
        split_rejects(_make_cases_df(spark).drop("c"), SPEC)


def test_rejects_null_map_values_but_allows_null_struct_fields(spark):
    df = spark.sql(
        """VALUES (1, map('a', array(1)), named_struct('x', int(NULL))),
                  (2, map('a', NULL), NULL), (3, map('a', array(NULL)), NULL) AS t(id, attrs, pack)"""
    )
    assert [
        row.id
        for row in split_rejects(df, TableSpec("ks", "t", ["id"])).accepted.collect()
    ] == [1]


@pytest.mark.parametrize(
    ("value", "loadable"),
    [
        ("array(array(array(1), array()), array())", True),
        ("array(array(array(1), NULL))", False),
        ("array(array(array(2.5D, NULL)))", False),
        ("array(map(1, 1))", True),
        ("array(map(1, int(NULL)))", False),
        ("array(named_struct('m', map(1, int(NULL))))", True),
        ("array(named_struct('m', map(1, 1)), NULL)", False),
        ("array(true, NULL, false)", False),
    ],
)
def test_detects_null_elements_in_nested_collections(spark, value, loadable):
    df = spark.sql(f"VALUES (1, {value}) AS t(id, value)")
    assert filter_loadable_rows(df, TableSpec("ks", "t", ["id"])).count() == loadable


def test_repair_drops_only_null_elements(spark):
    repaired_df = repair_rejects(
        split_rejects(_make_cases_df(spark), SPEC).rejected
    ).distinct()
    expected = [(1, ["x", "x"], None), (2, None, [["x"]]), (3, [], [[], ["y"]])]
    assert collect_sorted_tuples(repaired_df.select("c", "tags", "grid")) == expected


def test_timestamps_are_floored_to_millis_regardless_of_time_zone(spark):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 123_999)
    rows = [
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), [dst_gap_ts, None]),
        (None, None),
    ]
    truncated_ntz_df = truncate_timestamps(
        create_local_dataframe(
            spark, rows, "at timestamp_ntz, all array<timestamp_ntz>"
        )
    )
    assert collect_sorted_tuples(truncated_ntz_df) == [
        (None, None),
        (
            datetime(1969, 12, 31, 23, 59, 59, 999_000),
            [dst_gap_ts.replace(microsecond=123_000), None],
        ),
    ]
    truncated_ltz_df = truncate_timestamps(
        spark.sql("SELECT TIMESTAMP '2025-11-02 09:30:00.000999Z' AS at")
    )
    assert (
        truncated_ltz_df.select(F.unix_micros("at")).first()[0] == 1_762_075_800_000_000
    )


def test_timestamp_ntz_is_interpreted_as_utc(spark):
    utc_df = to_utc_timestamps(
        create_local_dataframe(spark, [(datetime(1970, 1, 2),)], "at timestamp_ntz")
    )
    assert utc_df.select(F.unix_seconds("at")).first()[0] == 86_400


def test_structs_are_serialized_to_json_at_any_depth(spark):
    df = spark.sql(
        "SELECT named_struct('a', 1, 'b', string(NULL)) AS `a.b`, array(named_struct('x', '\"'), NULL) AS all"
    )
    assert collect_dicts(conform_columns(df)) == [
        {"a.b": '{"a":1,"b":null}', "all": ['{"x":"\\""}', None]}
    ]


def test_arrays_with_null_elements_round_trip_through_json(spark):
    df = _make_cases_df(spark).select("c", "tags", "grid")
    json_df = store_as_json(df, ["tags", "grid"])
    assert split_rejects(
        json_df.dropna(subset="c"), TableSpec("ks", "t", ["c"])
    ).rejected.isEmpty()
    assert_same_rows(
        restore_from_json(json_df, [df.schema["tags"], df.schema["grid"]]), df.toArrow()
    )
