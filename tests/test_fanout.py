"""Tests that a fan-out to several tables matches separate exports with a single shuffle. All rows are synthetic."""

import random
from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from ringload import (
    Dataset,
    KeyedTable,
    SchemaError,
    TableSpec,
    append_export,
    append_to_tables,
)
from ringload.jobs.exports.bulk import export_by_user_and_by_item
from ringload.operators.upsert import INPUT_ROWS
from ringload.sources.local import create_local_dataframe
from ringload.sources.scratch import get_scratch_dir
from tests.support import assert_same_rows, get_data_dir, get_physical_plan

SCHEMA = "user long, token string, item long, score float, reasons array<string>, at timestamp_ntz"
BY_USER_SPEC = TableSpec("ks", "by_user", ["user"], ["token", "item"])
BY_ITEM_SPEC = TableSpec("ks", "by_item", ["item"], ["user"])
ORDER_COLUMNS = ("at", "token", "score")


def _rows(count, users=(None, *range(12)), items=(None, *range(12))):
    """Generate rows with nulls in every column, duplicates, and sub-millisecond timestamp differences."""
    rng = random.Random(count)
    timestamps = [
        None,
        *(
            datetime(2025, 3, 1, microsecond=micros)
            for micros in (1001, 1002, 1999, 2000)
        ),
    ]
    arrays = [None, [], ["a"], ["b", "a"], ["a", None]]
    choices = [
        users,
        [None, "", "home", "mail"],
        items,
        [None, float("nan"), 0.5, 2.0],
        arrays,
        timestamps,
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
    return rows + rows[: count // 10]


@pytest.fixture
def stored(spark, tmp_path):
    def write_input(rows):
        create_local_dataframe(spark, rows, SCHEMA).repartition(3).write.parquet(
            str(tmp_path / "input")
        )
        return Dataset.parquet(spark, str(tmp_path / "input"))

    return write_input


@pytest.fixture
def tables(spark, tmp_path):
    return [
        KeyedTable(spark, str(tmp_path), spec) for spec in (BY_USER_SPEC, BY_ITEM_SPEC)
    ]


@pytest.fixture
def plans(monkeypatch):
    """Record the physical plan of every table write."""
    recorded_plans = []
    original_write = KeyedTable.write_rows

    def record_plan_and_write(table, df, *args):
        recorded_plans.append(get_physical_plan(df))
        original_write(table, df, *args)

    monkeypatch.setattr(KeyedTable, "write_rows", record_plan_and_write)
    return recorded_plans


def test_recommendation_tables_need_no_per_table_shuffle(spark, tmp_path, plans):
    export_by_user_and_by_item(spark, get_data_dir("sf0.001"), str(tmp_path))
    assert [(plan.count("Exchange"), plan.count("Sort [")) for plan in plans] == [
        (0, 1),
        (0, 1),
    ]


@pytest.mark.parametrize(
    ("rows", "specs"),
    [
        pytest.param(_rows(1500), (BY_USER_SPEC, BY_ITEM_SPEC), id="odd rows"),
        pytest.param(
            _rows(900) + _rows(500, [1], [1]) + _rows(500, [None], [None]),
            (BY_USER_SPEC, BY_ITEM_SPEC),
            id="hot keys",
        ),
        pytest.param([], (BY_USER_SPEC, BY_ITEM_SPEC), id="empty"),
        pytest.param(
            _rows(300),
            (BY_USER_SPEC, TableSpec("ks", "t", ["token"], version_by=["at"])),
            id="versions",
        ),
        pytest.param(
            _rows(300),
            [replace(spec, clustering=["at"]) for spec in (BY_USER_SPEC, BY_ITEM_SPEC)],
            id="shared time",
        ),
    ],
)
def test_fanout_matches_separate_exports(spark, tmp_path, stored, rows, specs):
    source = stored(rows)
    fanout_tables = [
        KeyedTable(spark, str(tmp_path / "together"), spec) for spec in specs
    ]
    for table, result in zip(
        fanout_tables,
        append_to_tables(source, fanout_tables, writers=None, order_by=ORDER_COLUMNS),
        strict=True,
    ):
        baseline_table = KeyedTable(spark, str(tmp_path / "alone"), table.spec)
        batch = append_export(
            source, baseline_table, writers=None, order_by=ORDER_COLUMNS
        ).batch
        assert (result.accepted_rows, result.batch.stored_rows) == (
            batch.accepted_rows,
            batch.stored_rows,
        )
        assert (
            table.is_exported(source.name)
            and table.definition() == baseline_table.definition()
        )
        assert_same_rows(
            table.scan([result.batch], [INPUT_ROWS]),
            baseline_table.scan([batch], [INPUT_ROWS]).toArrow(),
        )
        assert_same_rows(table.quarantine(), baseline_table.quarantine().toArrow())


def test_hot_keys_are_aggregated_map_side_and_bypass_buckets(
    stored, tables, plans, monkeypatch
):
    staged_row_counts = []
    original_write = tables[0].write_rows

    def count_staged_rows_and_write(df, *args):
        staged_row_counts.extend(
            pq.read_metadata(file).num_rows
            for file in df.inputFiles()
            if "/staging-" in file
        )
        original_write(df, *args)

    monkeypatch.setattr(tables[0], "write_rows", count_staged_rows_and_write)
    uniform_rows = _rows(2000, range(2, 60), range(2, 60))
    append_to_tables(stored(uniform_rows + _rows(3000, [1], [1])), tables, writers=None)
    assert sum(staged_row_counts) == len(uniform_rows) and max(
        staged_row_counts
    ) < 1.5 * len(uniform_rows) / len(staged_row_counts)
    assert all("partial_max" in plan.split("Exchange")[1] for plan in plans)


def test_failure_between_tables_cleans_up_buckets_and_retry_writes_only_second_table(
    spark, stored, tables, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    source = stored(_rows(50))
    dirs_before = {directory.name for directory in get_scratch_dir(spark).children()}
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables[1], "write_rows", raise_interrupted)
        append_to_tables(source, tables, writers=2)
    assert {
        directory.name for directory in get_scratch_dir(spark).children()
    } == dirs_before
    assert [
        result.skipped for result in append_to_tables(source, tables, writers=2)
    ] == [True, False]
    assert all(
        result.skipped
        for result in append_to_tables(replace(source, load=raise_interrupted), tables)
    )


def test_missing_key_columns_raise_schema_error(stored, tables):
    with pytest.raises(SchemaError):
        append_to_tables(
            stored(_rows(10)).transform(lambda df: df.drop("item")), tables
        )
    assert not any(table.definition() for table in tables)
