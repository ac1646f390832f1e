"""Tests for table reads: merging without shuffling the large batch, key lookups, TTL expiry, and the batch log."""

import random
import re
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from ringload import (
    EVEN_KEYS,
    Dataset,
    KeyedTable,
    TableSpec,
    Throttle,
    append_export,
    bulk_export,
    read_partitions,
)
from ringload.operators.upsert import merge_exports, overlay_exports
from ringload.sources.local import create_local_dataframe
from ringload.sources.log import Batch, BatchLog
from ringload.sources.storage import StoragePath
from ringload.streaming.sinks import make_upsert_handler
from tests import plain
from tests.support import assert_same_rows, get_physical_plan, collect_sorted_tuples

SPEC = TableSpec("ks", "t", ["user"], ["item"])
SCHEMA = "user long, item int, label string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "it's é"), SPEC)


def _make_large_dataset(spark):
    df = spark.range(2000).selectExpr(
        "id div 2 AS user", "int(id % 2) AS item", "'old' AS label"
    )
    return Dataset.of(df, "large")


def _append_rows(table, name, rows, schema=SCHEMA, **options):
    return append_export(
        Dataset.of(create_local_dataframe(table.spark, rows, schema), name),
        table,
        writers=None,
        **options,
    )


def _find_shuffled_scans(df):
    """Return the plan lines of file scans whose nearest downstream exchange is a shuffle."""
    scans, exchanges = [], []
    for line in get_physical_plan(df).splitlines():
        depth = re.search(r"[\w*]|$", line).start()
        exchanges = [
            (exchange_depth, kind)
            for exchange_depth, kind in exchanges
            if exchange_depth < depth
        ]
        exchanges += [
            (depth, kind) for kind in re.findall(r"^\w*Exchange", line[depth:])
        ]
        if "FileScan" in line and exchanges and exchanges[-1][1] == "Exchange":
            scans.append(line)
    return "\n".join(scans)


def _get_range_id(user):
    return (plain.long_token(user) + 2**63) >> 60


def _get_scanned_range_ids(df):
    return {
        int(range_id)
        for file in df.inputFiles()
        for range_id in re.findall(r"range_id=(\d+)", file)
    }


@pytest.mark.parametrize("buckets", [None, 3])
@pytest.mark.parametrize("version_by", [(), ("v",)])
def test_overlay_exports_matches_merge_exports(spark, buckets, version_by):
    rng = random.Random(4)
    values_by_field = {
        "n int": [None, 1, 2],
        "`a.b` string": [None, "", "x"],
        "m map<string, int>": [None, {}, {"k": 1}],
    }

    def make_export(num_rows, *fields):
        keys = rng.sample(range(60), num_rows)
        rows = [
            (
                key,
                rng.choice([None, 1, 2]),
                *(rng.choice(values_by_field[name]) for name in fields),
            )
            for key in keys
        ]
        return spark.createDataFrame(rows, ", ".join(["`k.1` long", "v int", *fields]))

    int_field, string_field, map_field = values_by_field
    base_df, *updates = (
        make_export(40, int_field, string_field),
        make_export(20, int_field),
        make_export(20, map_field, int_field),
        make_export(0, string_field),
    )
    expected_df = merge_exports([base_df, *updates], ["k.1"], version_by)
    assert_same_rows(
        overlay_exports(base_df, updates, ["k.1"], version_by, buckets),
        expected_df.toArrow(),
    )


@pytest.mark.parametrize(
    "layout", ["runs", "buckets", "runs beyond the broadcast limit"]
)
def test_small_exports_merge_without_shuffling_large_batch(
    spark, many_tasks, configured, table, monkeypatch, layout
):
    configured(**{"spark.sql.maxMetadataStringLength": "1000"})
    if layout != "runs":
        monkeypatch.setattr("ringload.operators.lookup.BROADCAST_BYTES", 200)
    if layout == "buckets":
        large_batch = append_export(_make_large_dataset(spark), table, buckets=3).batch
    else:
        large_batch = bulk_export(
            _make_large_dataset(spark), table, None, ranges=2, census=EVEN_KEYS
        ).batch
    small_batch = _append_rows(
        table, "small", [(1, 0, "new"), (2, 0, None), (5000, 0, "added")]
    ).batch
    _append_rows(table, "keys only", [(1, 0), (6000, 0)], "user long, item int")

    shuffled_scans = _find_shuffled_scans(table.read())
    assert small_batch.name in shuffled_scans and (
        large_batch.name in shuffled_scans
    ) == layout.endswith("limit")
    upserted_rows = [(1, 0, "new"), (2, 0, None), (5000, 0, "added"), (6000, 0, None)]
    assert [
        row for row in collect_sorted_tuples(table.read()) if row[2] != "old"
    ] == upserted_rows and table.read().count() == 2002


def test_compaction_preserves_bucketing_and_leaves_no_catalog_entry(
    spark, many_tasks, configured, table
):
    configured(**{"spark.sql.maxMetadataStringLength": "1000"})
    append_export(_make_large_dataset(spark), table, buckets=3)
    _append_rows(table, "first", [(1, 0, "new"), (5000, 0, "added")])
    table.compact()
    (compacted_batch,) = table.live_batches()
    assert (
        compacted_batch.buckets,
        compacted_batch.stored_rows,
        len(table.read().inputFiles()),
    ) == (3, 2001, 3)
    _append_rows(table, "second", [(5000, 0, "again")])
    assert (
        compacted_batch.name not in _find_shuffled_scans(table.read())
        and not spark.catalog.listTables()
    )
    assert collect_sorted_tuples(table.read().filter("label != 'old'")) == [
        (1, 0, "new"),
        (5000, 0, "again"),
    ]


def test_lookup_scans_only_matching_token_ranges(spark, configured, table):
    configured(**{"spark.sql.maxMetadataStringLength": "1000"})
    bulk_export(_make_large_dataset(spark), table, None, ranges=16, census=EVEN_KEYS)
    # The lookup keys are int, but the token must be computed from the table's wider key type.
    result_df = read_partitions(
        table,
        create_local_dataframe(spark, [(7,), (7,), (300,), (None,), (-1,)], "user int"),
    )
    assert collect_sorted_tuples(result_df) == [
        (user, item, "old", plain.long_token(user))
        for user in (7, 300)
        for item in (0, 1)
    ]
    assert _get_scanned_range_ids(result_df) == set(
        map(_get_range_id, (7, 300, -1))
    ) and "In(token" in get_physical_plan(result_df)
    empty_df = read_partitions(table, create_local_dataframe(spark, [], "user long"))
    assert empty_df.collect() == [] and not _get_scanned_range_ids(empty_df)


def test_lookup_of_many_keys_merges_batches_without_broadcast(
    spark, many_tasks, table, monkeypatch
):
    monkeypatch.setattr("ringload.operators.lookup.BROADCAST_BYTES", 0)
    bulk_export(_make_large_dataset(spark), table, None, ranges=3, census=EVEN_KEYS)
    _append_rows(table, "small", [(2, 0, "new"), (3, 0, "new"), (2500, 0, "added")])
    result_df = read_partitions(
        table, spark.range(0, 3000, 2).withColumnRenamed("id", "user")
    )
    assert (
        collect_sorted_tuples(result_df)
        == collect_sorted_tuples(table.read(tokens=True).filter("user % 2 = 0"))
        and result_df.count() == 1001
    )


def test_lookup_handles_resumed_export_and_composite_keys(spark, tmp_path, monkeypatch):
    spark.range(200).selectExpr("string(id) AS token", "id % 2 AS `a.b`").write.parquet(
        str(tmp_path / "input")
    )
    source = Dataset.parquet(spark, str(tmp_path / "input"))
    table = KeyedTable(spark, str(tmp_path), TableSpec("ks", "t", ["token", "a.b"]))
    original_receive_runs = table.receive_runs

    def receive_half_then_fail(runs, *args):
        original_receive_runs(runs[:2], *args)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(table, "receive_runs", receive_half_then_fail)
        bulk_export(source, table, Throttle(1000, 2**20), ranges=4)
    assert bulk_export(source, table, Throttle(1000, 2**20), ranges=4).sent == [2, 3]
    result_df = read_partitions(
        table, spark.range(40).selectExpr("string(id) AS token", "1 AS `a.b`")
    )
    assert sorted(int(row.own_token) for row in result_df.collect()) == list(
        range(1, 40, 2)
    )


def test_reads_apply_stored_ttl_from_each_export_write_time(spark, tmp_path):
    first_write = datetime(2025, 3, 9, 2, 30)
    second_write = first_write + timedelta(seconds=60)
    first_expiry = first_write + timedelta(seconds=100)
    table_with_ttl = KeyedTable(spark, str(tmp_path), replace(SPEC, ttl_seconds=100))
    _append_rows(
        table_with_ttl, "a", [(1, 0, "a"), (2, 0, "a")], written_at=first_write
    )
    table = KeyedTable(spark, str(tmp_path), SPEC)
    second_batch = _append_rows(
        table, "b", [(2, 0)], "user long, item int", written_at=second_write
    ).batch
    table.compact()

    def read_as_of(timestamp):
        return collect_sorted_tuples(table.read(as_of=timestamp, write_times=True))

    assert (
        read_as_of(first_write - timedelta(seconds=1))
        == read_as_of(second_write + timedelta(seconds=100))
        == []
    )
    assert read_as_of(first_write) == [
        (1, 0, "a", first_write),
        (2, 0, "a", first_write),
    ]
    assert read_as_of(first_expiry - timedelta(microseconds=1)) == [
        (1, 0, "a", first_write),
        (2, 0, "a", second_write),
    ]
    assert (
        read_as_of(first_expiry) == [(2, 0, None, second_write)]
        and table.read().count() == 2
    )
    assert all(
        second_batch.name in file
        for file in table.read(as_of=first_expiry).inputFiles()
    )
    assert (
        read_partitions(
            table, spark.range(3).select(F.col("id").alias("user")), as_of=first_expiry
        ).count()
        == 1
    )


def test_metadata_io_per_micro_batch_is_constant(spark, table, monkeypatch):
    accessed_paths = []
    children = StoragePath.children
    read_text = StoragePath.read_text
    monkeypatch.setattr(
        StoragePath,
        "children",
        lambda path: accessed_paths.extend([path, *children(path)]) or children(path),
    )
    monkeypatch.setattr(
        StoragePath,
        "read_text",
        lambda path: accessed_paths.append(path) or read_text(path),
    )
    # Stub out the writes: they do no directory listing and would dominate the test's runtime.
    monkeypatch.setattr("ringload.plans.exports.run_together", lambda *_: None)
    handler = make_upsert_handler(table)
    empty_df = create_local_dataframe(spark, [], SCHEMA)
    access_counts = []
    for batch_id in range(100):
        accessed_paths.clear()
        handler(empty_df, f"batch {batch_id}")
        access_counts.append(len(accessed_paths))
    assert len(set(access_counts[2:])) == 1 and access_counts[-1] < 12
    assert [
        batch.export_id
        for batch in KeyedTable(spark, table.path.parent.parent, SPEC).batches()
    ] == [f"batch {batch_id}" for batch_id in range(100)]


def test_batch_log_loses_no_entries_with_concurrent_writers(
    spark, tmp_path, monkeypatch
):
    slow_log, fast_log = (BatchLog(StoragePath(spark, str(tmp_path))) for _ in range(2))
    original_publish = StoragePath.publish
    concurrent_batch_names = ["a", "b", "c"]

    def publish_after_concurrent_commits(path, text):
        while path.name == "slow.json" and concurrent_batch_names:
            fast_log.add(Batch(concurrent_batch_names.pop(), None, [], []))
            fast_log.batches()
        original_publish(path, text)

    monkeypatch.setattr(StoragePath, "publish", publish_after_concurrent_commits)
    slow_log.add(Batch("slow", None, [], []))
    assert (
        [batch.name for batch in fast_log.batches()]
        == [batch.name for batch in slow_log.batches()]
        == [*"abc", "slow"]
    )
