import threading
import time
from dataclasses import replace
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringload import (
    ChainError,
    Dataset,
    ExportTask,
    KeyedTable,
    SchemaError,
    TableSpec,
    Throttle,
    UnloadableRowsError,
    append_export,
    bulk_export,
    read_manifest,
    run_chain,
)
from ringload.functions.tokens import with_token
from ringload.operators.conform import conform_columns
from ringload.operators.layout import WRITERS_SETTING
from ringload.plans.refresh import export_delta, verify_export
from ringload.plans.series import append_by_day, daily_export_name, series_report
from ringload.session import run_together
from ringload.sources.arrow_files import SCHEMES_SETTING
from ringload.sources.delivery import (
    BUFFER_SETTING,
    RATE_SETTING,
    load_runs,
    read_throttled_rows,
)
from ringload.sources.local import create_local_dataframe
from ringload.sources.runs import list_runs, write_sorted_runs
from ringload.sources.scratch import get_scratch_dir
from ringload.sources.storage import StagingDirectory, StoragePath
from tests import plain
from tests.support import get_physical_plan, collect_sorted_tuples

SPEC = TableSpec("ks", "t", ["id"])
SCHEMA = "label string, id long"
ROWS = [("b", 1), (None, 3), ("a", 2), ("a", 1), ("lost", None), ("lost", None)]
EXPECTED_ROWS = [(None, 3), ("a", 2), ("b", 1)]
FAST_THROTTLE = Throttle(10_000, 2**20)
EXPORTS = {
    "bulk": partial(bulk_export, throttle=FAST_THROTTLE, ranges=1),
    "direct": partial(bulk_export, throttle=None, ranges=1),
    "append": append_export,
}


class InjectedFailure(Exception):
    pass


def _raise_injected_failure(*_):
    raise InjectedFailure


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "ware house é"), SPEC)


@pytest.fixture
def source(spark, tmp_path):
    create_local_dataframe(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "input"))
    return Dataset.parquet(spark, str(tmp_path / "input"))


@pytest.fixture
def frame(spark):
    return lambda name, rows, schema=SCHEMA: Dataset.of(
        create_local_dataframe(spark, rows, schema), name
    )


def _to_local_path(path: StoragePath) -> Path:
    return Path(str(path).removeprefix("file:"))


def _files(table):
    return {
        path: path.stat().st_mtime_ns for path in _to_local_path(table.path).rglob("*")
    }


def _list_staging_dirs(spark):
    return list(_to_local_path(get_scratch_dir(spark)).glob("staging-*"))


@pytest.mark.parametrize("kind", EXPORTS)
def test_repeated_export_is_skipped_until_marker_is_removed(spark, source, table, kind):
    export = EXPORTS[kind]
    first_result = export(source, table)
    assert (
        first_result.created_table,
        first_result.accepted_rows,
        first_result.batch.stored_rows,
    ) == (True, 4, 3)
    assert collect_sorted_tuples(table.read(tokens=True)) == [
        (label, key, plain.long_token(key)) for label, key in EXPECTED_ROWS
    ]
    assert not _list_staging_dirs(spark)

    files_before = _files(table)
    assert export(source.transform(_raise_injected_failure), table).skipped
    assert _files(table) == files_before

    _to_local_path(table.marker(source.name)).unlink()
    assert not export(source, table).skipped
    assert collect_sorted_tuples(table.read()) == EXPECTED_ROWS
    assert collect_sorted_tuples(table.quarantine()) == [("lost", None, "null_key")] * 2


@pytest.mark.parametrize("kind", EXPORTS)
def test_empty_input_creates_table_and_marker(frame, table, kind):
    assert EXPORTS[kind](frame("nothing", []), table).accepted_rows == 0
    assert table.is_exported("nothing") and table.read(tokens=True).collect() == []


def test_each_table_has_its_own_marker(spark, source, table, tmp_path):
    by_label = KeyedTable(spark, str(tmp_path), TableSpec("ks", "by_label", ["label"]))
    assert (
        not append_export(source, table).skipped
        and not append_export(source, by_label).skipped
    )
    assert collect_sorted_tuples(by_label.read()) == [
        ("a", 2),
        ("b", 1),
        ("lost", None),
    ]
    assert collect_sorted_tuples(by_label.quarantine()) == [(None, 3, "null_key")]


def test_marker_next_to_input_is_written_and_skips_later_exports(
    spark, source, table, tmp_path
):
    append_export(source.marked_in_place(), table, writers=None)
    assert list((tmp_path / "input_exported_to_cass").iterdir()) == []
    other_table = KeyedTable(spark, str(tmp_path), replace(SPEC, name="other"))
    assert (
        append_export(source.marked_in_place(), other_table).skipped
        and not other_table.path.exists()
    )


def test_range_count_scales_with_input_size(source, table, monkeypatch):
    monkeypatch.setattr(
        "ringload.plans.exports.partitions_for_size", lambda size: 2 if size > 0 else 1
    )
    bulk_export(
        source.transform(lambda df: df.sparkSession.range(50)), table, FAST_THROTTLE
    )
    assert sorted(
        path.name for path in _to_local_path(table.path).glob("batches/*/rows/*")
    ) == ["range_id=0", "range_id=1"]


def test_append_writes_one_file_per_writer(spark, table):
    append_export(Dataset.of(spark.range(1000), "numbers"), table, writers=7)
    assert len(list(_to_local_path(table.path).glob("batches/*/rows/*/part-*"))) == 7


def test_append_reads_writer_count_from_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(WRITERS_SETTING, "3")
    append_export(
        Dataset.of(session.range(1000), "numbers"),
        KeyedTable(session, str(tmp_path), SPEC),
    )
    assert len(list(tmp_path.glob("ks/t/batches/*/rows/*/part-*"))) == 3


def _inject_delivery_failure(table, monkeypatch, after_runs):
    """Make the first delivery fail partway through, and return a list that records the range IDs sent."""
    sent_ranges = []
    original_receive = table.receive_runs

    def receive_and_fail_once(runs, directory, throttle):
        should_fail = not sent_ranges
        # The last run before the failure is delivered, but its receipt is never written.
        runs = (
            [*runs[:after_runs], replace(runs[after_runs], receipt=None)]
            if should_fail
            else runs
        )
        original_receive(runs, directory, throttle)
        sent_ranges.extend(run.range_id for run in runs)
        if should_fail:
            raise InjectedFailure

    monkeypatch.setattr(table, "receive_runs", receive_and_fail_once)
    return sent_ranges


@pytest.mark.parametrize("input_changes", [False, True])
def test_retry_sends_only_missing_ranges(
    spark, table, tmp_path, monkeypatch, input_changes
):
    path = str(tmp_path / "input")
    spark.range(200).select(F.nullif("id", F.lit(7)).alias("id")).write.parquet(path)
    sent_ranges = _inject_delivery_failure(table, monkeypatch, after_runs=2)
    with pytest.raises(InjectedFailure):
        bulk_export(
            Dataset.parquet(spark, path), table, FAST_THROTTLE, ranges=4, manifest=True
        )
    assert (
        table.read().count() == 0
        and table.quarantine() is None
        and not _list_staging_dirs(spark)
    )

    if input_changes:
        spark.range(200, 300).write.mode("append").parquet(path)
    result = bulk_export(
        Dataset.parquet(spark, path), table, FAST_THROTTLE, ranges=4, manifest=True
    )
    assert result.built == result.sent == sent_ranges[3:]
    assert sent_ranges == ([0, 1, 2, 0, 1, 2, 3] if input_changes else [0, 1, 2, 2, 3])
    assert collect_sorted_tuples(table.read()) == [
        (key,) for key in range(300 if input_changes else 200) if key != 7
    ]
    assert table.quarantine().count() == 1 and not _list_staging_dirs(spark)
    assert (
        read_manifest(table, result.batch).agg(F.sum("row_count")).first()[0]
        == result.accepted_rows
    )


def test_retry_detects_nested_file_rewritten_with_same_size(
    spark, table, tmp_path, monkeypatch
):
    def write_input(label):
        arrow_table = pa.table({"id": range(100), "label": [label] * 100})
        pq.write_table(arrow_table, tmp_path / "in/d=1/p.parquet", compression="none")
        return Dataset.parquet(spark, str(tmp_path / "in"))

    (tmp_path / "in/d=1").mkdir(parents=True)
    _inject_delivery_failure(table, monkeypatch, after_runs=1)
    with pytest.raises(InjectedFailure):
        bulk_export(write_input("old"), table, FAST_THROTTLE, ranges=4)
    bulk_export(write_input("new"), table, FAST_THROTTLE, ranges=4)
    assert collect_sorted_tuples(table.read().groupBy("label").count()) == [
        ("new", 100)
    ]


@pytest.mark.parametrize(
    ("versions", "reused"), [((None, None), 0), (("1", "2"), 0), (("1", "1"), 2)]
)
def test_retry_reuses_runs_only_when_transform_version_matches(
    spark, source, table, monkeypatch, versions, reused
):
    sent_ranges = _inject_delivery_failure(table, monkeypatch, after_runs=2)
    with pytest.raises(InjectedFailure):
        bulk_export(
            source.transform(lambda _: spark.range(100), versions[0]),
            table,
            FAST_THROTTLE,
            ranges=4,
        )
    bulk_export(
        source.transform(lambda _: spark.range(100), versions[1]),
        table,
        FAST_THROTTLE,
        ranges=4,
    )
    assert sent_ranges[3:] == list(range(reused, 4)) and table.read().count() == 100


def test_source_of_unknown_size_requires_ranges(frame, table):
    with pytest.raises(ValueError, match="needs ranges"):
        bulk_export(frame("rows", ROWS), table)
    assert not table.path.exists()


def test_single_sender_delivers_many_runs_in_few_jobs(spark, table):
    original_receive = table.receive_runs
    tracker = spark.sparkContext.statusTracker()

    def receive_in_job_group(*args):
        spark.sparkContext.setJobGroup("delivery", "")
        original_receive(*args)

    table.receive_runs = receive_in_job_group
    bulk_export(
        Dataset.of(spark.range(10_000), "numbers"), table, FAST_THROTTLE, ranges=500
    )
    stages = [
        stage
        for job in tracker.getJobIdsForGroup("delivery")
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert [tracker.getStageInfo(stage).numTasks for stage in stages] == [1, 1]
    receipts = sorted(
        _to_local_path(table.path).glob("progress/*/*@*"),
        key=lambda path: int(path.name.partition("@")[0]),
    )
    assert len(receipts) == 500 and receipts == sorted(
        receipts, key=lambda path: path.stat().st_mtime_ns
    )
    assert table.read().count() == 10_000 and not _list_staging_dirs(spark)


def test_retry_after_complete_delivery_only_commits(source, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(table, "commit", _raise_injected_failure)
        bulk_export(source, table, FAST_THROTTLE, ranges=2)
    monkeypatch.setattr(table, "receive_runs", _raise_injected_failure)
    assert bulk_export(source, table, FAST_THROTTLE, ranges=2).accepted_rows == 4
    assert collect_sorted_tuples(table.read()) == EXPECTED_ROWS


def test_intervening_export_invalidates_receipts(source, frame, table, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(table, "commit", _raise_injected_failure)
        bulk_export(source, table, FAST_THROTTLE, ranges=2)
    append_export(frame("between", [("z", 1), ("z", 9)]), table, writers=None)
    assert len(bulk_export(source, table, FAST_THROTTLE, ranges=2).batch.folders) == 1
    assert collect_sorted_tuples(table.read()) == [*EXPECTED_ROWS, ("z", 9)]


@pytest.mark.parametrize("step", ["write_rows", "commit", "mark_exported"])
def test_failure_at_any_step_leaves_no_marker_and_retry_is_idempotent(
    source, table, monkeypatch, step
):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(table, step, _raise_injected_failure)
        append_export(source, table)
    assert not table.is_exported(source.name)
    assert append_export(source, table).accepted_rows == 4
    assert (
        collect_sorted_tuples(table.read()) == EXPECTED_ROWS
        and table.quarantine().count() == 2
    )
    assert table.written_keys().count() == len(EXPECTED_ROWS)


def _fail_export_before_marker(monkeypatch, source, table, **options):
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(table, "mark_exported", _raise_injected_failure)
        append_export(source, table, **options)


@pytest.mark.parametrize("buckets", [None, 2])
def test_chain_completes_unmarked_append_without_rewriting(
    spark, source, table, monkeypatch, buckets
):
    for _ in range(2):
        _fail_export_before_marker(monkeypatch, source, table, buckets=buckets)
    table = KeyedTable(spark, table.path.parent.parent, SPEC)
    monkeypatch.setattr(table, "write_rows", _raise_injected_failure)
    report = run_chain(
        [
            ExportTask(
                "rows", source, table, export=partial(append_export, buckets=buckets)
            )
        ]
    )
    assert (
        report.wrote("rows")
        and report.results["rows"].accepted_rows == 4
        and table.is_exported(source.name)
    )
    assert [batch.buckets for batch in table.live_batches()] == [buckets]
    assert (
        collect_sorted_tuples(table.read()) == EXPECTED_ROWS
        and collect_sorted_tuples(table.quarantine())
        == [("lost", None, "null_key")] * 2
    )


def test_retry_completes_empty_unmarked_append(source, table, monkeypatch):
    empty_source = source.transform(lambda df: df.limit(0), "1")
    _fail_export_before_marker(monkeypatch, empty_source, table)
    assert not append_export(empty_source, table).skipped
    assert table.read().count() == table.quarantine().count() == 0


def test_retried_append_uses_write_time_of_last_attempt(
    source, frame, table, monkeypatch
):
    _fail_export_before_marker(
        monkeypatch, source, table, written_at=datetime(2025, 3, 1)
    )
    append_export(
        frame("between", [("z", 1), ("z", 9)]), table, written_at=datetime(2025, 3, 2)
    )
    append_export(source, table, written_at=datetime(2025, 3, 3))
    expected = [
        *((*row, datetime(2025, 3, 3)) for row in EXPECTED_ROWS),
        ("z", 9, datetime(2025, 3, 2)),
    ]
    assert collect_sorted_tuples(table.read(write_times=True)) == expected


def test_unmarked_append_is_rewritten_if_rows_may_differ(
    spark, source, table, tmp_path, monkeypatch
):
    def get_labels_after_retry(first_source, retry_source, **options):
        fresh_table = KeyedTable(
            spark, str(tmp_path / f"warehouse{len(list(tmp_path.iterdir()))}"), SPEC
        )
        _fail_export_before_marker(monkeypatch, first_source, fresh_table)
        append_export(retry_source, fresh_table, **options)
        return collect_sorted_tuples(
            fresh_table.read().filter("id = 1").select("label")
        )

    def with_label(label, version):
        return source.transform(
            lambda df: df.withColumn("label", F.lit(label)), version
        )

    ranked_source = source.transform(
        lambda df: df.withColumn("rank", F.col("label") == "a"), "1"
    )
    assert get_labels_after_retry(ranked_source, ranked_source, order_by=["rank"]) == [
        ("a",)
    ]
    assert get_labels_after_retry(with_label("old", "1"), with_label("new", "2")) == [
        ("new",)
    ]
    assert get_labels_after_retry(with_label("old", None), with_label("new", None)) == [
        ("new",)
    ]

    _fail_export_before_marker(monkeypatch, source, table)
    create_local_dataframe(spark, [("c", 1)], SCHEMA).write.mode("overwrite").parquet(
        str(source.location)
    )
    append_export(source, table)
    assert (
        collect_sorted_tuples(table.read()) == [("c", 1)]
        and table.quarantine().count() == 0
    )


def test_export_upserts_after_marker_is_removed(frame, table):
    append_export(frame("feed", [("a", 1), ("a", 2)]), table, writers=None)
    _to_local_path(table.marker("feed")).unlink()
    append_export(frame("feed", [("b", 2)]), table, writers=None)
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", 2)]


def test_table_definition_is_immutable_after_first_export(spark, frame, tmp_path):
    def make_table(**overrides):
        return KeyedTable(spark, str(tmp_path), replace(SPEC, **overrides))

    append_export(frame("first", [("a", 1)]), make_table(ttl_seconds=60))
    files_before = _files(make_table())
    for incompatible_source in (
        frame("wider", [("b", 1, 0)], f"{SCHEMA}, extra int"),
        frame("retyped", [(1,)], "id int"),
    ):
        with pytest.raises(SchemaError):
            append_export(incompatible_source, make_table())
    with pytest.raises(SchemaError):
        append_export(frame("rekeyed", [("b", 1)]), make_table(clustering=["label"]))
    assert _files(make_table()) == files_before

    assert not append_export(
        frame("narrower", [(1,), (2,)], "id long"), make_table(ttl_seconds=1)
    ).created_table
    reopened_table = KeyedTable.open(spark, str(tmp_path), "ks", "t")
    assert (
        reopened_table.spec.ttl_seconds == 60
        and reopened_table.definition().create_statement.endswith("= 60")
    )
    assert collect_sorted_tuples(reopened_table.read()) == [(None, 2), ("a", 1)]


@pytest.mark.parametrize("columns", ["other long", "label struct<x: int>, id long"])
def test_invalid_schema_is_rejected_before_any_write(spark, table, columns):
    with pytest.raises(SchemaError):
        bulk_export(
            Dataset.of(spark.createDataFrame([], columns), "unfit"),
            table,
            FAST_THROTTLE,
            ranges=1,
        )
    assert not table.path.exists()


@pytest.mark.parametrize("kind", EXPORTS)
def test_handles_name_collisions_with_internal_columns(spark, frame, tmp_path, kind):
    schema = "token long, range_id int, reject_reason string, own_token string"
    table = KeyedTable(
        spark, str(tmp_path), TableSpec("ks", "t", ["token"], ["range_id"])
    )
    rows = [(1, 7, "a", "z"), (1, 7, "b", "y"), (None, 7, "mine", "x")]
    EXPORTS[kind](frame("first", rows, schema), table, order_by=["reject_reason"])
    assert collect_sorted_tuples(table.read(tokens=True)) == [
        (1, 7, "b", "y", plain.long_token(1))
    ]
    assert table.quarantine().columns == [
        "token",
        "range_id",
        "own_reject_reason",
        "own_token",
        "reject_reason",
    ]
    assert collect_sorted_tuples(table.quarantine()) == [
        (None, 7, "mine", "x", "null_key")
    ]

    append_export(frame("second", [(2, 8, "c", "w")], schema), table, writers=None)
    table.compact()
    assert table.read().columns == ["token", "range_id", "reject_reason", "own_token"]
    assert collect_sorted_tuples(table.read()) == [(1, 7, "b", "y"), (2, 8, "c", "w")]


@pytest.mark.parametrize("kind", EXPORTS)
def test_supports_arbitrary_column_names(frame, spark, tmp_path, kind):
    names = [
        "_slice",
        "a.b",
        "_hash",
        "_winner",
        "_apart",
        "_input_rows",
        "_export",
        "_metadata",
        "x y",
        "TOKEN",
    ]
    schema = ", ".join(f"`{name}` long" for name in names)
    table = KeyedTable(spark, str(tmp_path), TableSpec("ks", "t", ["_slice"], ["a.b"]))
    for export_name in ("first", "second"):
        EXPORTS[kind](frame(export_name, [range(10), [None] * 10], schema), table)
    assert (
        table.read().columns
        == table.definition().schema.names
        == table.quarantine().columns[:-1]
        == names
    )
    assert collect_sorted_tuples(table.read(tokens=True)) == [
        (*range(10), plain.long_token(0))
    ]


def test_rejected_row_fails_export_when_quarantine_is_disabled(source, table):
    with pytest.raises(UnloadableRowsError) as exc_info:
        bulk_export(source, table, FAST_THROTTLE, quarantine=False)
    assert exc_info.value.counts == {"null_key": 2} and not table.path.exists()


@pytest.mark.parametrize("kind", EXPORTS)
def test_export_fails_if_source_declared_loadable_has_invalid_rows(source, table, kind):
    with pytest.raises(UnloadableRowsError):
        EXPORTS[kind](source.loadable(), table)
    assert table.read().count() == 0 and not table.is_exported(source.name)


def test_truncates_key_timestamps_before_and_value_timestamps_after_deduplication(
    spark, frame, tmp_path
):
    early, late = (
        datetime(2025, 1, 1, microsecond=micros) for micros in (1_100, 1_900)
    )
    truncated_ts = early.replace(microsecond=1_000)
    rows = [(1, early, "z"), (1, late, "a")]
    schema = "id long, at timestamp_ntz, v string"
    for clustering, expected_value in (([], "a"), (["at"], "z")):
        table = KeyedTable(
            spark, str(tmp_path / expected_value), replace(SPEC, clustering=clustering)
        )
        bulk_export(
            frame("times", rows, schema),
            table,
            FAST_THROTTLE,
            order_by=["at"],
            ranges=1,
        )
        assert collect_sorted_tuples(table.read()) == [
            (1, truncated_ts, expected_value)
        ]


def test_versions_are_compared_at_full_precision_across_exports_and_compaction(
    spark, frame, tmp_path
):
    early, middle, late = (
        datetime(2025, 1, 1, microsecond=micros) for micros in (100, 500, 900)
    )
    table = KeyedTable(spark, str(tmp_path), replace(SPEC, version_by=["at"]))
    full_schema = "id long, at timestamp_ntz, name string, n int"
    narrow_schema = "id long, at timestamp_ntz, n int"
    append_export(frame("a", [(1, early, "z", 9)], full_schema), table, writers=None)
    append_export(frame("b", [(1, late, 1)], narrow_schema), table, writers=None)
    append_export(frame("c", [(1, early, 8)], narrow_schema), table, writers=None)
    table.compact()
    append_export(frame("d", [(1, middle, "a", 7)], full_schema), table, writers=None)
    assert collect_sorted_tuples(table.read()) == [(1, datetime(2025, 1, 1), "a", 1)]


def test_compaction_preserves_rows_and_avoids_merge_on_read(frame, table):
    append_export(frame("a", ROWS), table, writers=None)
    append_export(frame("b", [(None, 1), ("c", 4)]), table, writers=None)
    merged_rows = collect_sorted_tuples(table.read())
    table.compact()
    assert (
        collect_sorted_tuples(table.read())
        == merged_rows
        == [(None, 1), (None, 3), ("a", 2), ("c", 4)]
    )
    assert (
        "Aggregate" not in table.read()._jdf.queryExecution().optimizedPlan().toString()
    )
    assert table.quarantine().count() == 2


def test_concurrent_exports_are_serialized(spark, tmp_path):
    write_lock, overlaps = threading.Lock(), []

    class OverlapDetectingTable(KeyedTable):
        def write_rows(self, *args):
            overlaps.append(not write_lock.acquire(blocking=False))
            super().write_rows(*args)
            write_lock.release()

    def run_export(name):
        df = spark.range(50).withColumn("label", F.lit(name))
        source = (
            Dataset.of(df, name).transform(_raise_injected_failure)
            if name == "broken"
            else Dataset.of(df, name)
        )
        try:
            return append_export(
                source, OverlapDetectingTable(spark, str(tmp_path), SPEC), writers=2
            ).skipped
        except InjectedFailure:
            return None

    outcomes = run_together(
        spark, *(partial(run_export, name) for name in ("broken", "a", "b", "a"))
    )
    assert (
        outcomes[0] is None
        and sorted(outcomes[1:]) == [False, False, True]
        and overlaps == [False, False]
    )
    assert collect_sorted_tuples(
        KeyedTable(spark, str(tmp_path), SPEC).read().groupBy("label").count()
    ) in ([("a", 50)], [("b", 50)])


@pytest.mark.parametrize("senders", [1, 3])
def test_delivery_respects_rate_limit_and_copies_bytes_exactly(
    spark, many_tasks, tmp_path, senders
):
    df = with_token(
        spark.range(4000).withColumn("noise", F.sha2(F.col("id").cast("string"), 256)),
        ["id"],
    )
    write_sorted_runs(df, SPEC, str(tmp_path / "runs"), 3)
    staged_files = {
        path.relative_to(tmp_path / "runs"): path.read_bytes()
        for path in tmp_path.glob("runs/*/part-*")
    }
    total_bytes = sum(map(len, staged_files.values()))
    throttle = Throttle(
        mbits_per_second=total_bytes * 8 / 1e6 / 2, buffer_bytes=4096, senders=senders
    )

    start_time = time.monotonic()
    load_runs(spark, str(tmp_path / "runs"), str(tmp_path / "target"), throttle)
    assert time.monotonic() - start_time >= 2
    assert {
        path.relative_to(tmp_path / "target"): path.read_bytes()
        for path in tmp_path.glob("target/*/*")
    } == staged_files

    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("target/*/*")
    }
    load_runs(spark, str(tmp_path / "runs"), str(tmp_path / "target"), throttle)
    assert {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("target/*/*")
    } == mtimes_before


def test_delivery_through_spark_preserves_rows_and_order(
    spark, many_tasks, configured, odd_dir, tmp_path
):
    configured(**{SCHEMES_SETTING: "", "spark.sql.files.maxRecordsPerFile": "10"})
    spec = TableSpec("ks", "t", ["locale"], ["edit_id"])
    edits_df = conform_columns(spark.read.parquet(f"{odd_dir}/item_catalog.parquet"))
    df = with_token(edits_df.filter(F.length("locale") > 0), ["locale"])
    write_sorted_runs(df, spec, str(tmp_path / "runs"), 2)
    load_runs(
        spark,
        str(tmp_path / "runs"),
        str(tmp_path / "target"),
        Throttle(1000, 5000, senders=2),
    )

    def read_run_rows(dir_name):
        runs = list_runs(StoragePath(spark, str(tmp_path / dir_name)))
        files = [
            [
                pq.ParquetFile(_to_local_path(file)).read().to_pylist()
                for file in run.files()
            ]
            for run in runs
        ]
        return [[row for file in run for row in file] for run in files]

    assert (
        read_run_rows("target") == read_run_rows("runs")
        and sum(map(len, read_run_rows("runs"))) == df.count()
    )
    throttled_df = read_throttled_rows(
        list_runs(StoragePath(spark, str(tmp_path / "runs")))[:1], FAST_THROTTLE
    )
    assert (
        "Exchange" not in get_physical_plan(throttled_df)
        and throttled_df.select(F.spark_partition_id()).distinct().count() == 1
    )


def test_throttle_requires_rate_and_buffer_size(spark):
    session = spark.newSession()
    session.conf.set(RATE_SETTING, "200")
    with pytest.raises(ValueError, match=BUFFER_SETTING):
        Throttle.from_settings(session)
    with pytest.raises(ValueError):
        Throttle(0, 1)
    assert Throttle.from_settings(session, Throttle(1, 2, 3)) == Throttle(200, 2, 3)
    session.conf.set(BUFFER_SETTING, "64")
    assert Throttle.from_settings(session) == Throttle(200, 64 * 2**20)


def test_listing_handles_special_characters_and_skips_hidden_files(spark, tmp_path):
    directory = tmp_path / "a, {b} é"
    directory.mkdir()
    location = StoragePath(spark, str(directory))
    assert location.children() == (location / "absent").children() == []
    for name in ("x,y", "z}", " 100%", ".hidden", "_SUCCESS"):
        (directory / name).write_text(name)
    assert [child.read_text() for child in location.children()] == [
        " 100%",
        "x,y",
        "z}",
    ]


def test_staging_directory_deletes_only_its_own_files(spark, tmp_path):
    (tmp_path / "keep").write_text("")
    with StagingDirectory(StoragePath(spark, str(tmp_path))) as staging_dir:
        (staging_dir.path / "file").publish("text")
        for name in ("..", "../keep", ""):
            with pytest.raises(ValueError):
                staging_dir.discard(name)
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_chain_stops_at_first_error_and_resumes_on_next_call(spark, frame, tmp_path):
    def make_task(name, *dependencies):
        table = KeyedTable(spark, str(tmp_path), replace(SPEC, name=name))
        return ExportTask(
            name,
            frame(name, ROWS),
            table,
            dependencies,
            partial(append_export, writers=None),
        )

    first = make_task("first")
    second = make_task("second", "first")
    third = make_task("third", "second")
    for invalid_chain in (
        [first, third],
        [replace(first, after=["third"]), second, third],
        [first, first],
    ):
        with pytest.raises(ValueError):
            run_chain(invalid_chain)
    assert not list(tmp_path.iterdir())

    with pytest.raises(ChainError) as exc_info:
        run_chain([third, replace(second, export=_raise_injected_failure), first])
    assert exc_info.value.report.states == {
        "first": "SUCCESS",
        "second": "ERROR",
        "third": "WAITING",
    }
    report = run_chain([third, second, first])
    assert set(report.states.values()) == {"SUCCESS"}
    assert [report.wrote(name) for name in ("first", "second", "third")] == [
        False,
        True,
        True,
    ]


def test_append_by_day_resumes_with_incomplete_and_new_days(spark, table, monkeypatch):
    day1, day2, day3 = (date(2025, 3, day) for day in (1, 2, 3))
    rows = [
        (1, day2, "b"),
        (1, day1, "z"),
        (2, day1, "z"),
        (None, day2, "lost"),
        (3, day3, "c"),
    ]
    feed_df = create_local_dataframe(spark, rows, "id long, day date, label string")
    append_feed = partial(
        append_by_day, name="feed", day="day", table=table, writers=None
    )
    original_mark_exported = table.mark_exported
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(
            table,
            "mark_exported",
            lambda name: (
                _raise_injected_failure()
                if name == daily_export_name("feed", day2)
                else original_mark_exported(name)
            ),
        )
        append_feed(feed_df.filter(F.col("day") < day3))

    report_df = series_report(append_feed(feed_df), "feed", "day", table)
    assert collect_sorted_tuples(report_df) == [
        (day1, True, 2, 0, 1),
        (day2, False, 1, 1, 1),
        (day3, False, 1, 0, 1),
    ]
    assert not _list_staging_dirs(spark)
    with pytest.raises(ValueError, match="without a day"):
        append_feed(feed_df.withColumn("day", F.lit(None).cast("date")))


def test_delta_export_writes_only_changes_and_verification_reports_stale_rows(
    spark, table, tmp_path
):
    old_df = create_local_dataframe(
        spark, [("same", 1), ("before", 2), ("gone", 3)], SCHEMA
    )
    new_df = create_local_dataframe(
        spark, [("same", 1), ("after", 2), ("new", 4), ("lost", None)], SCHEMA
    )
    append_export(Dataset.of(old_df, "old"), table, writers=None)
    expected_mismatches = [
        (2, "different", ["label"]),
        (3, "extra", []),
        (4, "missing", []),
    ]
    assert (
        collect_sorted_tuples(verify_export(new_df, table, ["label"]))
        == expected_mismatches
    )

    export_delta(
        old_df,
        new_df,
        table,
        StoragePath(spark, str(tmp_path / "stale")),
        name="new",
        compared=["label"],
    )
    assert collect_sorted_tuples(table.scan([table.exports()["new"]])) == [
        ("after", 2),
        ("new", 4),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "stale/attempt-*"))
    ) == [(3,)]
    assert collect_sorted_tuples(verify_export(new_df, table, ["label"])) == [
        (3, "extra", [])
    ]
