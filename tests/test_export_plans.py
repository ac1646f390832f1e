"""Tests for export plans: scan, shuffle and sort counts, task balance under key skew, and the manifest."""

import re
import time
from collections import Counter
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringload import (
    EVEN_KEYS,
    Dataset,
    KeyedTable,
    MissingSettingError,
    TableSpec,
    Throttle,
    append_export,
    bulk_export,
    read_manifest,
    take_census,
)
from ringload.plans.series import append_by_day
from ringload.session import changed_settings
from ringload.sources.delivery import BUFFER_SETTING, RATE_SETTING
from ringload.sources.local import create_local_dataframe
from tests import plain
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_physical_plan,
    collect_sorted_tuples,
)

SPEC = TableSpec("ks", "t", ["user"], ["item"])
FAST_THROTTLE = Throttle(10_000, 2**20)
EXPORTS = {
    "bulk": partial(bulk_export, throttle=FAST_THROTTLE, ranges=2, census=EVEN_KEYS),
    "direct": partial(
        bulk_export, throttle=None, ranges=2, census=EVEN_KEYS, manifest=True
    ),
    "append": partial(append_export, writers=3),
    "buckets": partial(append_export, buckets=3),
}


class PlanRecordingTable(KeyedTable):
    """A KeyedTable that records the physical plan of its most recent write."""

    def write_rows(self, df, *args):
        self.plan = get_physical_plan(df)
        super().write_rows(df, *args)


@pytest.fixture
def table(spark, tmp_path):
    return PlanRecordingTable(spark, str(tmp_path), SPEC)


def _with_row_counter(df):
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def _make_skewed_rows(spark, item="string(id % 5000)"):
    """Return a DataFrame where user 0 has a third of the rows and about a tenth have a null user."""
    user_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 499 END"
    return spark.range(30_000, numPartitions=6).selectExpr(
        f"{user_expr} AS user", f"{item} AS item", "id"
    )


def _read_stored_files(tmp_path):
    files = sorted(tmp_path.glob("ks/t/batches/*/rows/*/part-*"))
    return [
        [
            (row["token"], row["item"], row["id"])
            for row in pq.ParquetFile(f).read().to_pylist()
        ]
        for f in files
    ]


def _expected_order(df):
    latest_id_by_key = {
        (row["user"], row["item"]): row["id"]
        for row in collect_dicts(df)
        if row["user"] is not None
    }
    tokens = {
        user: plain.long_token(user) for user in {user for user, _ in latest_id_by_key}
    }
    return sorted(
        (tokens[user], item, row_id)
        for (user, item), row_id in latest_id_by_key.items()
    )


@pytest.mark.parametrize("manifest", [False, True])
def test_bulk_export_uses_one_shuffle_and_one_sort_without_sampling(
    spark, table, manifest
):
    bulk_export(
        Dataset.of(_make_skewed_rows(spark), "rows"),
        table,
        None,
        ranges=2,
        census=EVEN_KEYS,
        manifest=manifest,
    )
    assert re.findall(r"Exchange \w+", table.plan) == [
        "Exchange shufflepartitionidpassthrough"
    ]
    assert table.plan.count("Sort [") == 1 and not re.search(
        "Sample|Python", table.plan
    )


def test_append_partially_aggregates_before_shuffle(spark, table):
    append_export(Dataset.of(_make_skewed_rows(spark), "rows"), table, writers=None)
    _, map_side_plan = table.plan.split("Exchange")
    assert (
        map_side_plan.startswith(" hashpartitioning") and "partial_max" in map_side_plan
    )


@pytest.mark.parametrize("kind", EXPORTS)
def test_quarantines_rejected_rows_unchanged_in_single_scan(
    spark, many_tasks, tmp_path, kind
):
    exact_ts, truncated_ts = (
        datetime(2025, 1, 1, microsecond=micros) for micros in (1999, 1000)
    )
    schema = "user string, item timestamp_ntz, times array<timestamp_ntz>, attrs map<string, int>"
    rejects = [
        *[((None, exact_ts, [exact_ts], {"a": 1}), "null_key")] * 3,
        ((None, exact_ts, [exact_ts], {"a": 2}), "null_key"),
        (("", exact_ts, None, None), "empty_partition_key"),
        *[(("u", exact_ts, [exact_ts, None], None), "null_element")] * 2,
        (("u", exact_ts, [], {"a": None}), "null_element"),
    ]
    valid_rows = [("u", exact_ts, [exact_ts], {"a": 1})] * 2
    source_df, rows_read = _with_row_counter(
        spark.createDataFrame(
            [*valid_rows, *(row for row, _ in rejects)], schema
        ).coalesce(2)
    )
    table = KeyedTable(spark, str(tmp_path), SPEC)
    batch = EXPORTS[kind](Dataset.of(source_df, "rows"), table).batch

    assert (rows_read.value, batch.accepted_rows, batch.stored_rows) == (10, 2, 1)
    assert collect_sorted_tuples(table.read()) == [
        ("u", truncated_ts, [truncated_ts], [("a", 1)])
    ]
    expected_df = spark.createDataFrame(
        [(*row, reason) for row, reason in rejects], f"{schema}, reject_reason string"
    )
    assert_same_rows(table.quarantine(), expected_df.toArrow())


def test_append_by_day_scans_feed_once_and_commits_in_date_order(spark, table):
    days = [date(2025, 3, day) for day in (3, 1, 2)]
    rows = [(user, "i", day) for day in days for user in (1, 1, None)]
    feed_df, rows_read = _with_row_counter(
        create_local_dataframe(spark, rows, "user long, item string, day date")
    )
    append_by_day(feed_df, "feed", "day", table, writers=2)
    assert rows_read.value == 9 and "Aggregate" not in table.plan
    assert [
        (batch.export_id[-10:], batch.accepted_rows) for batch in table.batches()
    ] == [(str(day), 2) for day in sorted(days)]
    assert (
        collect_sorted_tuples(table.read()) == [(1, "i", days[0])]
        and table.quarantine().count() == 3
    )


def test_append_by_day_pipelines_planning_and_serializes_writes(
    spark, table, monkeypatch
):
    events = []
    original_write = table.write_rows
    original_check = table.check

    def write_slowly(*args):
        time.sleep(0.5)
        original_write(*args)
        events.append("written")

    feed_df = create_local_dataframe(
        spark,
        [(1, "i", date(2025, 3, day)) for day in (1, 2, 3)],
        "user long, item string, day date",
    )
    table.define(feed_df.schema)
    monkeypatch.setattr(table, "write_rows", write_slowly)
    monkeypatch.setattr(
        table,
        "check",
        lambda schema: events.append("planned") or original_check(schema),
    )
    append_by_day(feed_df, "feed", "day", table, writers=None)
    assert events[1:] == [
        "planned",
        "planned",
        "written",
        "planned",
        "written",
        "written",
    ]


def test_skewed_partition_is_split_and_counted_once(spark, table, tmp_path):
    df = _make_skewed_rows(spark)
    key_stats = take_census(df, SPEC, tasks=16)
    assert (
        key_stats.rows == 30_000
        and set(key_stats.cuts["user"].to_pylist()) == {0}
        and not key_stats.repeated_key
    )
    batch = bulk_export(
        Dataset.of(df, "rows"), table, None, ranges=4, census=key_stats, manifest=True
    ).batch

    files = _read_stored_files(tmp_path)
    expected = _expected_order(df)
    assert [row for file in files for row in file] == expected
    hot_key_counts = [
        sum(row[0] == plain.long_token(0) for row in file) for file in files
    ]
    assert max(hot_key_counts) < 0.2 * sum(hot_key_counts)

    manifest_df = read_manifest(table, batch)
    assert [file.rpartition("/")[2] for file in manifest_df.inputFiles()] == [
        "manifest.json"
    ]
    input_counts = Counter(
        (plain.long_token(row["user"]) + 2**63) >> 62
        for row in collect_dicts(df.dropna())
    )
    tokens_by_range = {
        range_id: [token for token, *_ in expected if (token + 2**63) >> 62 == range_id]
        for range_id in range(4)
    }
    assert collect_sorted_tuples(manifest_df) == [
        (r, len(t), len(set(t)), min(t), max(t), input_counts[r] - len(t))
        for r, t in tokens_by_range.items()
    ]
    assert read_manifest(table, batch, ranges=1).first()[1:3] == (len(expected), 499)


def test_key_profiling_reads_only_key_columns(spark):
    df = _make_skewed_rows(spark).withColumn(
        "costly", F.raise_error(F.lit("this column was computed"))
    )
    assert take_census(df, SPEC, tasks=8).cut_count in range(3, 8)


def test_hot_primary_key_is_pre_aggregated(spark, table, tmp_path):
    df = _make_skewed_rows(spark, item="'same'")
    bulk_export(Dataset.of(df, "rows"), table, None, ranges=8)
    assert "partial_max" in table.plan.rpartition("Exchange hashpartitioning")[2]
    assert [
        row for file in _read_stored_files(tmp_path) for row in file
    ] == _expected_order(df)
    assert table.quarantine().count() == df.filter("user is null").count()


def test_split_points_support_composite_keys_of_any_type(spark, tmp_path):
    spec = TableSpec("ks", "t", ["a", "b"], ["at", "x"])
    timestamp_col = F.timestamp_micros(F.col("id") * 700).alias("at")
    df = spark.range(4000).select(
        F.lit("é").alias("a"),
        F.lit(b"\xff").alias("b"),
        timestamp_col,
        F.lit(1.5).alias("x"),
        "id",
    )
    table = KeyedTable(spark, str(tmp_path), spec)
    bulk_export(Dataset.of(df, "rows"), table, None, ranges=1)
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in sorted(tmp_path.rglob("part-*"))
    ]
    assert len(ids_per_file) > 4 and sum(ids_per_file, []) == list(
        {row_id * 700 // 1000: row_id for row_id in range(4000)}.values()
    )


def test_export_reads_throttle_from_session_config_and_fails_if_missing(spark, table):
    source = Dataset.of(_make_skewed_rows(spark).limit(5), "rows")
    original_conf = spark.conf.getAll
    with changed_settings(spark, {RATE_SETTING: "200", BUFFER_SETTING: None}):
        with pytest.raises(MissingSettingError, match=f"set {BUFFER_SETTING}$"):
            bulk_export(source, table, ranges=1)
        assert not table.path.exists()
        with changed_settings(spark, {BUFFER_SETTING: "64"}):
            assert bulk_export(source, table, ranges=1).throttle == Throttle(
                200, 64 * 2**20
            )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("spec", "throttle", "ranges"),
    [
        (SPEC, FAST_THROTTLE, None),
        (SPEC, None, 16),
        (TableSpec("ks", "t", ["user", "surface"], ["item"]), FAST_THROTTLE, None),
    ],
)
def test_sort_tasks_scale_with_input_size_and_split_hot_key(
    spark, tmp_path, monkeypatch, spec, throttle, ranges
):
    monkeypatch.setattr("ringload.plans.exports.stored_bytes", lambda _: 500 * 2**20)
    df = spark.range(20_000).selectExpr(
        "if(id % 4 = 0, 0, id) AS user", "'home' AS surface", "id AS item"
    )
    df.write.parquet(str(tmp_path / "input"))
    table = KeyedTable(spark, str(tmp_path / "tables"), spec)
    batch = bulk_export(
        Dataset.parquet(spark, str(tmp_path / "input")), table, throttle, ranges=ranges
    ).batch
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in (tmp_path / "tables").rglob("part-*.parquet")
    ]
    assert (
        batch.ranges == (ranges or 1)
        and sum(row_counts) == 20_000
        and max(row_counts) < 1500
    )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(df)
