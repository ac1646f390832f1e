"""Test cluster writes, replacing the connector with a fake data source that records its options and rows."""

import json
import re
import sys
import time
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage

from ringload import (
    ClusterTable,
    Dataset,
    TableSpec,
    Throttle,
    append_export,
    bulk_export,
)
from ringload.plans.series import append_by_day
from ringload.sources.cluster import HOSTS_SETTING
from ringload.sources.runs import list_runs, read_runs_in_order
from ringload.sources.storage import StoragePath
from tests import plain

SPEC = TableSpec("ks", "t", ["id"], ttl_seconds=60)


@pytest.fixture
def cluster(spark, tmp_path):
    class RecordingWriter(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, rows):
            from uuid import uuid4

            record = {"options": self.options, "rows": [row.asDict() for row in rows]}
            Path(self.options["folder"], f"{uuid4().hex}.json").write_text(
                json.dumps(record)
            )
            return WriterCommitMessage()

    class RecordingDataSource(DataSource):
        @classmethod
        def name(cls):
            return "recording"

        def writer(self, schema, overwrite):
            return RecordingWriter(self.options)

    spark.dataSource.register(RecordingDataSource)
    statements = []
    options = {"folder": str(tmp_path)}
    table = ClusterTable(
        spark, str(tmp_path / "books"), SPEC, statements.append, options, "recording"
    )
    return (
        table,
        statements,
        lambda: [json.loads(path.read_text()) for path in tmp_path.glob("*.json")],
    )


def _source(spark):
    return Dataset.of(
        spark.range(60).selectExpr("nullif(id % 40, 7) AS id", "id AS version"),
        "numbers",
    )


def _expected_rows():
    return sorted(
        (
            {"id": key, "version": key + 40 if key < 20 else key}
            for key in range(40)
            if key != 7
        ),
        key=str,
    )


def test_append_creates_table_and_uses_requested_writer_count(spark, cluster):
    table, statements, get_writes = cluster
    assert append_export(_source(spark), table, writers=3).accepted_rows == 58
    assert append_export(_source(spark), table, writers=3).skipped
    assert statements == [table.definition().create_statement]
    assert [
        (write["options"]["keyspace"], write["options"]["table"])
        for write in get_writes()
    ] == [("ks", "t")] * 3
    assert (
        sorted((row for write in get_writes() for row in write["rows"]), key=str)
        == _expected_rows()
    )
    assert table.quarantine().count() == 2


def test_append_by_day_does_not_write_rejected_rows_to_cluster(spark, cluster):
    table, _, get_writes = cluster
    feed_df = spark.range(6).selectExpr(
        "nullif(id % 3, 0) AS id", "DATE '2025-03-01' + int(id div 3) AS day"
    )
    append_by_day(feed_df, "feed", "day", table, store_day=False, writers=1)
    assert [sorted(row["id"] for row in write["rows"]) for write in get_writes()] == [
        [1, 2]
    ] * 2
    assert table.quarantine().collect() == [(None, "null_key")] * 2


def test_bulk_load_sends_each_run_in_token_order_within_rate_limit(spark, cluster):
    table, _, get_writes = cluster
    original_receive_runs = table.receive_runs
    durations = []

    def timed_receive_runs(*args):
        start_time = time.monotonic()
        original_receive_runs(*args)
        durations.append(time.monotonic() - start_time)

    table.receive_runs = timed_receive_runs
    # Each of the 39 rows takes at least 16 bytes for its two columns.
    throttle = Throttle(
        mbits_per_second=39 * 16 * 8 / 1e6 / 2, buffer_bytes=64, runs_per_job=1
    )
    bulk_export(_source(spark), table, throttle, ranges=2)
    assert sum(durations) >= 2
    assert (
        sorted((row for write in get_writes() for row in write["rows"]), key=str)
        == _expected_rows()
    )
    assert len(get_writes()) == 2
    for write in get_writes():
        tokens = [plain.long_token(row["id"]) for row in write["rows"]]
        assert tokens == sorted(tokens) and (tokens[0] < 0) == (tokens[-1] < 0)


@pytest.mark.parametrize("senders", [1, 3])
def test_each_sender_loads_its_runs_in_one_write_in_token_order(
    spark, cluster, senders
):
    table, _, get_writes = cluster
    result = bulk_export(
        Dataset.of(spark.range(3000), "numbers"),
        table,
        Throttle(1000, 2**20, senders),
        ranges=60,
    )
    assert result.sent == list(range(60)) and len(get_writes()) == senders
    ids_per_write = [[row["id"] for row in write["rows"]] for write in get_writes()]
    assert sorted(sum(ids_per_write, [])) == list(range(3000))
    assert all(ids == sorted(ids, key=plain.long_token) for ids in ids_per_write)


def test_interrupted_load_resumes_after_last_completed_write(spark, cluster, tmp_path):
    table, _, get_writes = cluster
    spark.range(400, numPartitions=1).write.parquet(str(tmp_path / "numbers"))
    source = Dataset.parquet(spark, str(tmp_path / "numbers"))
    throttle = Throttle(1000, 2**20, runs_per_job=3)
    original_write_rows = table.write_rows

    def fail_after_first_write(*args):
        if get_writes():
            raise ConnectionError
        original_write_rows(*args)

    table.write_rows = fail_after_first_write
    with pytest.raises(ConnectionError):
        bulk_export(source, table, throttle, ranges=6)
    table.write_rows = original_write_rows
    assert bulk_export(source, table, throttle, ranges=6).sent == [3, 4, 5]
    assert sorted(row["id"] for write in get_writes() for row in write["rows"]) == list(
        range(400)
    )


def test_runs_are_read_in_order_across_file_splits(spark, configured, tmp_path):
    configured(**{"spark.sql.files.maxPartitionBytes": "20000"})
    df = spark.range(90_000, numPartitions=2).selectExpr(
        "id", "int(id div 50000) AS range_id"
    )
    writer = df.sortWithinPartitions("range_id", "id").write.partitionBy("range_id")
    writer.options(
        **{"maxRecordsPerFile": 30_000, "parquet.block.size": 16_000}
    ).parquet(str(tmp_path / "runs"))

    runs_df = read_runs_in_order(list_runs(StoragePath(spark, str(tmp_path / "runs"))))

    assert [row.id for row in runs_df.collect()] == list(range(90_000))
    assert not re.search(
        "Sort|Exchange", runs_df._jdf.queryExecution().executedPlan().toString()
    )


def test_client_receives_hosts_and_create_statement(spark, tmp_path, monkeypatch):
    session, client = spark.newSession(), MagicMock()
    # Use placeholder hosts and a mock Cassandra client.
    session.conf.set(HOSTS_SETTING, "one.invalid, two.invalid")
    monkeypatch.setitem(sys.modules, "cassandra", client)
    monkeypatch.setitem(sys.modules, "cassandra.cluster", client)
    table = ClusterTable.connect(session, str(tmp_path), SPEC)
    table.define(spark.range(1).schema)
    client.Cluster.assert_called_once_with(["one.invalid", "two.invalid"])
    client.Cluster().__enter__().connect().execute.assert_called_once_with(
        table.definition().create_statement
    )


def test_failed_create_statement_does_not_persist_definition(spark, tmp_path):
    def raise_connection_error(_):
        raise ConnectionError

    table = ClusterTable(spark, str(tmp_path), SPEC, raise_connection_error)
    with pytest.raises(ConnectionError):
        append_export(_source(spark), table)
    assert table.definition() is None
