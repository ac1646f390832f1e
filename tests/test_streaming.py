"""Test each streaming job with multiple micro-batches, out-of-order input and a restart after a failure."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ringload import KeyedTable
from ringload.jobs.equivalents import equivalent_sql
from ringload.jobs.streams import monitors, tables
from ringload.operators.validation import REJECT_REASON
from ringload.streaming.state import state_settings
from tests import plain
from tests.support import (
    assert_same_rows,
    input_rows,
    get_physical_plan,
    run_duckdb_sql,
)

# job -> (streaming source, last table written, table with a quarantine, SQL for the expected rejects)
STREAMING_JOBS = {
    tables.follow_recommendations: (
        "user_recs",
        tables.STREAMED_RECS,
        tables.STREAMED_RECS,
        "FROM user_recs WHERE (user_id + item_id)::TEXT || surface IS NULL OR list_count(reasons) < len(reasons)",
    ),
    tables.follow_profile_updates: (
        "profile_updates",
        tables.STREAMED_PROFILES,
        tables.STREAMED_PROFILES,
        "FROM (SELECT user_id FROM user_profiles UNION ALL SELECT user_id FROM profile_updates) WHERE user_id IS NULL",
    ),
    tables.follow_run_log: ("als_runs", tables.STREAMED_MODEL_REGISTRY, None, None),
    monitors.follow_ratings: (
        "item_ratings",
        monitors.RATINGS_MANIFEST,
        monitors.STREAMED_RATINGS,
        "FROM item_ratings WHERE user_id IS NULL OR item_id IS NULL",
    ),
    monitors.monitor_catalog_edits: ("item_catalog", monitors.EDIT_COUNTS, None, None),
}


def _run_with_failure_and_restart(
    spark,
    job,
    odd_dir,
    tmp_path,
    monkeypatch,
    source_name,
    last_table_spec,
    after_marker,
):
    """Run the job on two files, fail its second micro-batch, then restart it with a third, backdated file."""
    input_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    shutil.copytree(
        odd_dir,
        input_dir,
        ignore=lambda directory, _: ["part-0.parquet"]
        * directory.endswith(f"{source_name}.parquet"),
    )
    original_mark_exported = KeyedTable.mark_exported
    marked_export_ids = []

    def fail_on_second_batch(table, export_id):
        should_fail = table.spec == last_table_spec and export_id.endswith("batch 1")
        if after_marker or not should_fail:
            original_mark_exported(table, export_id)
            marked_export_ids.append(export_id)
        if should_fail:
            raise RuntimeError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(KeyedTable, "mark_exported", fail_on_second_batch)
        job(spark, str(input_dir), output_dir, batch_bytes=1)
    assert "None" not in marked_export_ids[-1].split()

    late_file = shutil.copy(
        Path(odd_dir, f"{source_name}.parquet", "part-0.parquet"),
        input_dir / f"{source_name}.parquet",
    )
    os.utime(late_file, (86_400, 86_400))
    return job(spark, str(input_dir), output_dir, batch_bytes=1), output_dir


@pytest.mark.parametrize(
    ("job", "after_marker"),
    [
        *((job, False) for job in STREAMING_JOBS),
        (tables.follow_run_log, True),
        (monitors.follow_ratings, True),
    ],
)
def test_results_do_not_depend_on_batches_or_restarts(
    spark, odd_dir, tmp_path, monkeypatch, job, after_marker
):
    monkeypatch.setattr("ringload.streaming.sinks._COMPACT_AT", 2)
    source_name, last_table_spec, quarantine_spec, rejects_sql = STREAMING_JOBS[job]
    result_df, output_dir = _run_with_failure_and_restart(
        spark,
        job,
        odd_dir,
        tmp_path,
        monkeypatch,
        source_name,
        last_table_spec,
        after_marker,
    )
    assert_same_rows(result_df, run_duckdb_sql(equivalent_sql(job), odd_dir))
    if quarantine_spec:
        assert (
            KeyedTable(spark, output_dir, quarantine_spec).quarantine().count()
            == run_duckdb_sql(rejects_sql, odd_dir).num_rows
        )
    if job is monitors.monitor_catalog_edits:
        rejected_count = sum(
            row.edit_count for row in result_df.collect() if row.verdict != "accepted"
        )
        quarantine_df = (
            KeyedTable(spark, output_dir, monitors.ACCEPTED_EDITS)
            .quarantine()
            .drop(REJECT_REASON)
        )
        edits_by_id = {
            row["edit_id"]: row for row in input_rows(odd_dir, "item_catalog")
        }
        assert quarantine_df.count() == rejected_count
        assert_same_rows(
            quarantine_df,
            [
                edits_by_id[row.edit_id]
                for row in quarantine_df.select("edit_id").distinct().collect()
            ],
        )


def test_state_settings_restores_spark_conf_on_exit(spark):
    original_conf = spark.conf.getAll
    with state_settings(spark):
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(
            spark.sparkContext.defaultParallelism
        )
    assert spark.conf.getAll == original_conf


def test_each_message_is_written_or_quarantined_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    job = tables.follow_feedback
    result_df, output_dir = _run_with_failure_and_restart(
        spark,
        job,
        odd_dir,
        tmp_path,
        monkeypatch,
        "feedback_messages",
        tables.MESSAGES,
        False,
    )

    valid_rows, malformed_rows = [], []
    for message in {
        row["msg_id"]: row for row in input_rows(odd_dir, "feedback_messages")
    }.values():
        decoded = plain.decode(
            message["payload"],
            {"user_id": 64, "item_id": 64, "kind": str, "dwell_ms": 32},
        )
        if decoded is None:
            malformed_rows.append(
                {"msg_id": message["msg_id"], "payload": message["payload"]}
            )
        else:
            valid_rows.append(
                {
                    "msg_id": message["msg_id"],
                    "sent_at": plain.truncate_to_millis(message["sent_at"]),
                    **decoded,
                }
            )
    table = KeyedTable(spark, output_dir, tables.MESSAGES)
    assert_same_rows(result_df, valid_rows)
    assert_same_rows(table.quarantine().select("msg_id", "payload"), malformed_rows)
    assert table.written_keys().count() == len(valid_rows)
    assert get_physical_plan(table.read()).count("FileScan") == 1


def test_stored_rating_does_not_depend_on_arrival_order(spark, tmp_path):
    (tmp_path / "item_ratings.parquet").mkdir()
    for file_index, day in enumerate((9, 1)):
        rating = {
            "user_id": [1],
            "item_id": [2],
            "rating": pa.array([day], pa.float32()),
            "rated_at": [datetime(2025, 3, day)],
        }
        pq.write_table(
            pa.table(rating),
            path := tmp_path / f"item_ratings.parquet/{file_index}.parquet",
        )
        os.utime(path, (86_400 * (file_index + 1),) * 2)
    (totals,) = monitors.follow_ratings(
        spark, str(tmp_path), str(tmp_path / "out"), batch_bytes=1
    ).collect()
    assert (totals.received_rows, totals.table_rows) == (2, 1)
    assert (
        KeyedTable(spark, str(tmp_path / "out"), monitors.STREAMED_RATINGS)
        .read()
        .first()
        .rating
        == 9
    )
