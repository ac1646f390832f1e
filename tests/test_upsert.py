import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest

from ringload import TableSpec
from ringload.operators.compare import diff_by_key
from ringload.operators.expiry import (
    expire_rows,
    expiry_schedule,
    live_cells,
    live_rows,
)
from ringload.operators.upsert import latest_by_key, merge_exports
from ringload.sources.local import create_local_dataframe
from tests.support import collect_dicts, get_physical_plan, collect_sorted_tuples

NOON = datetime(2025, 3, 9, 12)


def test_deduplication_keeps_max_row_regardless_of_input_order(spark):
    rows = [
        (1, 1, "z"),
        (1, 2, "a"),
        (1, 2, "b"),
        (1, None, "zz"),
        *[(2, None, None)] * 2,
        (3, 1, "é"),
        (3, 1, "z"),
    ]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        shuffled_df = create_local_dataframe(
            spark, rows, "id int, version int, v string"
        )
        latest_df = latest_by_key(shuffled_df, ["id"], ["version"], count_rows=True)
        assert collect_sorted_tuples(latest_df) == [
            (1, 2, "b", 4),
            (2, None, None, 2),
            (3, 1, "é", 2),
        ]


def test_tiebreak_columns_after_kept_columns_are_pruned(spark):
    df = spark.range(8).selectExpr(
        "0 AS key", "id % 2 AS first", "-id AS kept", "rand() AS unread", "id % 3 AS at"
    )
    latest_df = latest_by_key(df, ["key"], ["at"], keep=["kept"])
    assert collect_sorted_tuples(latest_df) == [
        (0, -5)
    ] and "unread" not in get_physical_plan(latest_df)


def test_nan_sorts_highest_and_arrays_compare_lexicographically(spark):
    rows = [
        (1, math.inf, []),
        (1, math.nan, None),
        (2, 0.0, ["a", "z"]),
        (2, 0.0, ["b"]),
        (3, 0.0, None),
        (3, 0.0, []),
    ]
    latest_rows = collect_sorted_tuples(
        latest_by_key(
            create_local_dataframe(
                spark, rows, "id int, score float, tags array<string>"
            ),
            ["id"],
        )
    )
    assert math.isnan(latest_rows[0][1])
    assert latest_rows[1:] == [(2, 0.0, ["b"]), (3, 0.0, [])]


def test_deduplication_preserves_nested_maps_and_supports_key_only_input(spark):
    df = spark.sql(
        """VALUES (1, map('z', 1, 'a', NULL), array(map('k', map(1, 2)), NULL)), (1, NULL, NULL), (2, NULL, array())
           AS t(id, flat, deep)"""
    )
    latest_df = latest_by_key(df, ["id"])
    assert latest_df.dtypes == df.dtypes
    assert collect_sorted_tuples(latest_df) == [
        (1, [("z", 1), ("a", None)], [[("k", [(1, 2)])], None]),
        (2, None, []),
    ]
    assert collect_sorted_tuples(latest_by_key(df.select("id"), ["id"])) == [(1,), (2,)]


def test_deduplication_uses_partial_aggregation_and_a_single_shuffle(spark):
    plan = get_physical_plan(
        latest_by_key(
            spark.range(9).selectExpr("id % 2 AS key", "string(id) AS text"), ["key"]
        )
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]


def test_later_exports_overwrite_only_columns_in_their_schema(spark):
    exports = [
        create_local_dataframe(
            spark,
            [(1, "a", 10), (2, "b", 20), (3, "c", 30)],
            "id int, name string, score int",
        ),
        create_local_dataframe(
            spark, [(1, None, 11), (4, "d", 40)], "id int, name string, score int"
        ),
        create_local_dataframe(spark, [(22, 2), (None, 5)], "score int, id int"),
    ]
    expected = [
        (1, None, 11),
        (2, "b", 22),
        (3, "c", 30),
        (4, "d", 40),
        (5, None, None),
    ]
    assert collect_sorted_tuples(merge_exports(exports, ["id"])) == expected
    assert (
        collect_sorted_tuples(merge_exports([*exports, exports[-1]], ["id"]))
        == expected
    )


def test_merge_prunes_unselected_columns(spark):
    exports = [
        spark.range(3).selectExpr("id", f"{value} AS wanted", "map(id, id) AS unread")
        for value in (1, 2)
    ]
    projected_df = merge_exports(exports, ["id"]).select("wanted")
    assert collect_sorted_tuples(projected_df) == [
        (2,)
    ] * 3 and "unread" not in get_physical_plan(projected_df)
    assert collect_sorted_tuples(merge_exports(exports, ["id"]).filter("id = 1")) == [
        (1, 2, [(1, 1)])
    ]


def test_merge_keeps_highest_version_regardless_of_export_order(spark):
    full_df = create_local_dataframe(
        spark,
        [(1, 5, "a", 10), (2, 1, "b", 20)],
        "id int, version int, name string, score int",
    )
    partial_df = create_local_dataframe(
        spark, [(1, 4, 11), (2, 2, None), (2, 0, 9)], "id int, version int, score int"
    )
    for exports in ([full_df, partial_df], [partial_df, full_df]):
        merged_df = merge_exports(exports, ["id"], ["version"]).select(*full_df.columns)
        assert collect_sorted_tuples(merged_df) == [(1, 5, "a", 10), (2, 2, "b", None)]


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp"])
@pytest.mark.parametrize(
    ("ttl", "age", "alive"),
    [(60, 59, 1), (60, 59.9, 1), (60, 60, 0), (0, 99, 1), (None, 99, 1)],
)
def test_row_expires_exactly_at_ttl(spark, kind, ttl, age, alive):
    written_at = NOON.replace(
        microsecond=999_999, tzinfo=UTC if kind == "timestamp" else None
    )
    df = create_local_dataframe(spark, [(written_at,), (None,)], f"at {kind}")
    assert expire_rows(df, "at", ttl, NOON + timedelta(seconds=age)).count() == alive


def test_upsert_resets_ttl(spark):
    old_ts = NOON - timedelta(seconds=100)
    new_ts = NOON - timedelta(seconds=9.5)
    writes = [(1, old_ts, "old"), (1, new_ts, "new"), (2, datetime.min, "x")]
    df = create_local_dataframe(spark, writes, "id int, at timestamp_ntz, v string")
    live_df = live_rows(df, TableSpec("ks", "t", ["id"], ttl_seconds=60), "at", NOON)
    assert collect_sorted_tuples(live_df.drop("at")) == [
        (1, "new", NOON + timedelta(seconds=50), 50)
    ]
    no_ttl_df = live_rows(df, TableSpec("ks", "t", ["id"], ttl_seconds=0), "at", NOON)
    assert collect_sorted_tuples(no_ttl_df.drop("at")) == [
        (1, "new", None, None),
        (2, "x", None, None),
    ]


def test_each_column_expires_by_its_own_last_write(spark):
    old_ts = NOON - timedelta(seconds=100)
    new_ts = NOON - timedelta(seconds=1)
    initial_writes = [(1, old_ts, "a", 1), (2, new_ts, "b", 2), (3, old_ts, "c", 3)]
    full_df = create_local_dataframe(
        spark, initial_writes, "id int, at timestamp_ntz, name string, n int"
    )
    partial_df = create_local_dataframe(
        spark,
        [(1, new_ts, None), (2, new_ts, 1), (2, new_ts, 7)],
        "id int, at timestamp_ntz, n int",
    )
    live_df = live_cells(
        [full_df, partial_df], TableSpec("ks", "t", ["id"], ttl_seconds=60), "at", NOON
    )
    assert collect_sorted_tuples(live_df) == [(1, None, None), (2, "b", 7)]


def test_expiry_schedule(spark):
    one_day = timedelta(days=1)
    writes = [
        (1, 1, NOON),
        (1, 1, NOON + one_day),
        (1, 2, NOON),
        (2, 1, NOON),
        (3, 1, None),
    ]
    df = create_local_dataframe(spark, writes, "user int, item int, at timestamp_ntz")
    schedule_df = expiry_schedule(
        df, TableSpec("ks", "t", ["user"], ["item"], ttl_seconds=12 * 3600), "at"
    )
    assert collect_sorted_tuples(schedule_df) == [
        (date(2025, 3, 10), 2, 1, 1),
        (date(2025, 3, 11), 1, 1, 0),
    ]


def test_diff_is_null_and_nan_safe_and_ignores_map_order(spark):
    old_df = spark.sql(
        """VALUES (1, double('NaN'), map('a', 1, 'b', 2)), (2, NULL, NULL), (3, 1.0D, map()), (4, NULL, NULL)
           AS t(id, score, attrs)"""
    )
    new_df = spark.sql(
        """VALUES (1, double('NaN'), map('b', 2, 'a', 1)), (2, NULL, NULL), (3, 2.0D, NULL), (5, NULL, NULL)
           AS t(id, score, attrs)"""
    )
    diff_rows = collect_dicts(diff_by_key(old_df, new_df, ["id"], ["score", "attrs"]))
    assert sorted(
        (row["id"], row["change_kind"], row["differing_columns"]) for row in diff_rows
    ) == [
        (3, "changed", ["score", "attrs"]),
        (4, "stale", []),
        (5, "added", []),
    ]
