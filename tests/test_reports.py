"""Tests for reports and reshaping jobs, using small inputs with hand-computed expected results."""

import shutil
from datetime import date, datetime

from ringload import TableSpec
from ringload.jobs.exports.reshaped import export_scoring_history, export_top_lists
from ringload.jobs.quality.catalog import repair_catalog
from ringload.jobs.quality.tables import export_clean_datasets
from ringload.jobs.streams.inputs import INPUT_SCHEMAS
from ringload.operators.documents import build_documents
from ringload.operators.history import change_counts, find_stale_overwrites
from ringload.operators.profiling import (
    column_profile,
    compare_candidate_keys,
    tombstones,
    find_largest_partitions,
)
from ringload.sources.local import create_local_dataframe
from tests.support import collect_sorted_tuples

NAN = float("nan")
BY_USER_SPEC = TableSpec("ks", "t", ["user"], ["item"])


def at(day: int, micros: int = 0) -> datetime:
    return datetime(2025, 3, day, microsecond=micros)


def make_input_df(spark, name, rows):
    """Build a job's input DataFrame from dictionaries, filling missing columns with null."""
    columns = create_local_dataframe(spark, [], INPUT_SCHEMAS[name]).columns
    return create_local_dataframe(
        spark,
        [tuple(row.get(column) for column in columns) for row in rows],
        INPUT_SCHEMAS[name],
    )


def write_input(spark, data_dir, name, rows):
    make_input_df(spark, name, rows).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_change_counts_use_nan_and_null_safe_equality(spark):
    initial_df = create_local_dataframe(
        spark, [(1, NAN), (2, 1.0), (3, None)], "id int, value double"
    )
    writes = [
        (1, 1, NAN),
        (2, 1, None),
        (3, 1, None),
        (4, 1, None),
        (4, 2, 5.0),
        (2, 2, None),
        (5, 2, 0.0),
    ]
    exports_df = create_local_dataframe(
        spark, writes, "id int, export int, value double"
    )
    assert collect_sorted_tuples(
        change_counts(initial_df, exports_df, ["id"], "export", ["value"])
    ) == [(1, 1, 1, 2, 1, 4), (2, 1, 1, 1, 0, 5)]


def test_overwrite_is_stale_only_if_strictly_older_than_previous_export(spark):
    rows = [
        (1, 1, 5),
        (1, 2, 3),
        (1, 2, 4),
        (1, 3, 4),
        (2, 1, 9),
        (2, 2, None),
        (2, 3, 1),
        (3, 1, 7),
        (3, 4, 6),
    ]
    stale_df = find_stale_overwrites(
        create_local_dataframe(spark, rows, "id int, export int, at int"),
        ["id"],
        "export",
        "at",
    )
    assert collect_sorted_tuples(stale_df) == [(1, 2, 4, 1, 5), (3, 4, 6, 1, 7)]


def test_column_profile_counts_bytes_and_nested_nulls(spark):
    rows = [
        ("é日", [[1, None], []], NAN),
        (None, None, None),
        ("", [None], 1.0),
        ("abcd", [], 1.0),
    ]
    profile_df = column_profile(
        create_local_dataframe(
            spark, rows, "text string, lists array<array<int>>, number double"
        )
    )
    assert collect_sorted_tuples(profile_df) == [
        ("lists", 2, 1, 2, None, 2),
        ("number", 3, 1, None, None, None),
        ("text", 1, 1, None, 5, None),
    ]


def test_compare_candidate_keys_counts_rows_lost_to_null_and_duplicate_keys(spark):
    df = create_local_dataframe(
        spark,
        [(1, 1), (1, 1), (1, 2), (1, None), (2, 1), (None, 1)],
        "user int, item int",
    )
    candidates = {"pair": BY_USER_SPEC, "user": TableSpec("ks", "t", ["user"])}
    assert collect_sorted_tuples(compare_candidate_keys(df, candidates)) == [
        ("pair", 2, 3, 1, 2, 2),
        ("user", 1, 2, 3, 2, 1),
    ]


def test_largest_partitions_break_ties_by_key_and_report_share_of_table(spark):
    rows = [
        (3, 1, "éé"),
        (2, 1, None),
        (2, 2, ""),
        (1, 1, "abcdefghijkl"),
        (4, 1, "abcd"),
    ]
    largest_df = find_largest_partitions(
        create_local_dataframe(spark, rows, "user int, item int, note string"),
        BY_USER_SPEC,
        2,
    )
    assert collect_sorted_tuples(largest_df) == [(1, 1, 1, 16, 0.4), (2, 2, 2, 8, 0.2)]


def test_tombstones_count_nulls_and_all_collections_after_deduplication(spark):
    rows = [
        (1, 1, 1, None, ["a"]),
        (1, 1, 2, NAN, None),
        (1, 2, None, None, []),
        (2, 1, 1, 0.0, None),
        (None, 1, 1, None, None),
    ]
    df = create_local_dataframe(
        spark, rows, "user int, item int, version int, score double, tags array<string>"
    )
    assert collect_sorted_tuples(
        tombstones(df, BY_USER_SPEC, ["version"], warning_at=1)
    ) == [(1, 2, 2, 2, 4, True), (2, 1, 0, 1, 1, False)]


def test_build_documents_sorts_members_bytewise_and_keeps_nulls(spark):
    df = create_local_dataframe(
        spark,
        [(1, "é", 'a"'), (1, "z", None), (1, "Z", ""), (2, "a", "b")],
        "id int, name string, value string",
    )
    assert collect_sorted_tuples(build_documents(df, ["id"], "name", "value")) == [
        (1, '{"Z":"","z":null,"é":"a\\""}', 3),
        (2, '{"a":"b"}', 1),
    ]


def _make_als_runs_df(spark):
    # "Aa" and "BB" have the same Java hash code, so their configurations share a signature.
    runs = [
        (1, "Aa", "FAILED", 1),
        (3, "Aa", "SUCCESS", 2),
        (2, "Aa", "SUCCESS", 2),
        (4, "Aa", None, None),
    ]
    runs += [
        (5, "BB", "FAILED", 3),
        (6, "other", "SUCCESS", None),
        (7, "other", "FAILED", 9),
    ]
    rows = [
        {
            "run_id": run_id,
            "user_col": name,
            "run_state": state,
            "started_at": day and at(day),
        }
        for run_id, name, state, day in runs
    ]
    return make_input_df(spark, "als_runs", rows)


def test_top_lists_use_latest_valid_score_per_item(spark, tmp_path):
    scores = [
        (10, 9.0, 1, ["old"]),
        (10, NAN, 2, None),
        (12, 2.0, 1, None),
        (11, 2.0, 1, ["a"]),
        (13, 1.0, 1, None),
        (14, None, 1, None),
    ]
    rows = [
        {
            "user_id": 1,
            "surface": "home",
            "item_id": item_id,
            "score": score,
            "scored_at": at(day),
            "reasons": reasons,
        }
        for item_id, score, day, reasons in scores
    ]
    top_lists_df = export_top_lists(
        spark, write_input(spark, tmp_path, "user_recs", rows), length=2
    )
    assert collect_sorted_tuples(top_lists_df) == [
        (1, "home", ["11", "12"], [["a"], []], 2.0)
    ]


def test_scoring_history_deduplicates_per_millisecond(spark, tmp_path):
    scores = [
        (at(1, 100), 7, 1.0),
        (at(1, 900), 6, 2.0),
        (at(1, 1_000), 5, None),
        (None, 9, 9.0),
    ]
    rows = [
        {
            "user_id": 1,
            "surface": "home",
            "item_id": 2,
            "scored_at": scored_at,
            "run_id": run_id,
            "score": score,
        }
        for scored_at, run_id, score in scores
    ]
    history_df = export_scoring_history(
        spark, write_input(spark, tmp_path, "user_recs", rows)
    )
    day = date(2025, 3, 1)
    assert collect_sorted_tuples(history_df.drop("token")) == [
        (1, day, at(1), "home", 2, 7, 1.0),
        (1, day, at(1, 1_000), "home", 2, 5, None),
    ]


def test_repaired_edit_overwrites_only_older_edits(spark, tmp_path):
    edits = [
        (1, "a", ["x"], 1),
        (2, "a", ["y", None], 2),
        (3, "b", [None], 1),
        (4, "b", None, 2),
        (5, "", [None], 3),
    ]
    rows = [
        {
            "edit_id": edit_id,
            "sku": sku,
            "locale": "en",
            "tags": tags,
            "updated_at": at(day),
        }
        for edit_id, sku, tags, day in edits
    ]
    repaired_df = repair_catalog(
        spark, write_input(spark, tmp_path, "item_catalog", rows)
    )
    assert collect_sorted_tuples(repaired_df) == [
        ("a", "en", 2, ["y"], None, True),
        ("b", "en", 4, None, None, False),
    ]


def test_one_invalid_row_rejects_entire_dataset(spark, empty_dir, tmp_path):
    valid_row = {"user_id": 1, "surface": "home", "item_id": 1, "reasons": []}
    rows = [valid_row | {"score": NAN}, valid_row, valid_row | {"reasons": None}]
    for count, expected in ((2, (2, 0, True, 1)), (3, (3, 1, False, 0))):
        data_dir = shutil.copytree(
            empty_dir,
            tmp_path / str(count),
            ignore=shutil.ignore_patterns("user_recs.parquet"),
        )
        report_df = export_clean_datasets(
            spark, write_input(spark, data_dir, "user_recs", rows[:count])
        )
        assert collect_sorted_tuples(report_df)[-1] == ("user_recs", *expected)
