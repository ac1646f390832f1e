from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ringload import TableSpec
from ringload.functions.tokens import with_token
from ringload.jobs.planning.sizes import measure_datasets
from ringload.operators.layout import (
    MIB,
    cluster_by_token,
    partitions_for_size,
    repartition_by_size,
    repartition_for_writers,
    size_columns,
    sort_partitions,
)
from ringload.operators.lookup import join_lookup_tables
from ringload.operators.numbering import (
    count_preceding_rows,
    top_n_per_group,
    with_buckets,
)
from ringload.sources.datasets import dataset_size
from ringload.sources.local import create_local_dataframe
from ringload.sources.runs import (
    list_runs,
    read_runs,
    with_stored_position,
    write_sorted_runs,
)
from ringload.sources.storage import StoragePath
from tests import plain
from tests.support import (
    assert_same_rows,
    collect_dicts,
    input_rows,
    get_physical_plan,
    collect_sorted_tuples,
)

SPEC = TableSpec("ks", "t", ["user"], ["item"])
PARTITION_COUNTS_BY_SIZE = {
    0: 1,
    256 * MIB: 1,
    512 * MIB - 1: 1,
    512 * MIB: 2,
    10_240 * MIB: 40,
}


def _make_skewed_rows(spark, num_rows=3000):
    """Return a skewed DataFrame in which user 0 has half of the rows."""
    return spark.range(num_rows, numPartitions=3).selectExpr(
        "if(id % 2 = 0, 0, id % 101) AS user", "-id AS item"
    )


def _partition_row_counts(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def _assert_all_recommendations_stored(stored_df, data_dir):
    columns = stored_df.columns
    assert_same_rows(
        stored_df,
        [
            {name: row[name] for name in columns}
            for row in input_rows(data_dir, "user_recs")
        ],
    )


def test_partition_counts_round_down(spark):
    assert {
        size: partitions_for_size(size) for size in PARTITION_COUNTS_BY_SIZE
    } == PARTITION_COUNTS_BY_SIZE
    sizes_df = create_local_dataframe(
        spark, zip(PARTITION_COUNTS_BY_SIZE), "size long"
    ).withColumns(size_columns("size"))
    assert collect_sorted_tuples(sizes_df) == [
        (size, max(1, size // MIB), count)
        for size, count in PARTITION_COUNTS_BY_SIZE.items()
    ]


def test_repartition_distributes_identical_rows_evenly(spark):
    identical_df = spark.range(1000, numPartitions=2).select(F.lit(1).alias("user"))
    assert (
        sorted(_partition_row_counts(repartition_for_writers(identical_df)))
        == [100] * 10
    )
    assert (
        sorted(_partition_row_counts(repartition_by_size(identical_df, 1024 * MIB)))
        == [250] * 4
    )


def test_sort_partitions_defaults_to_first_column_nulls_first(spark):
    df = create_local_dataframe(
        spark, [("b", 1), (None, 3), ("a", 2)], "label string, id long"
    ).coalesce(1)
    assert [row.id for row in sort_partitions(df).collect()] == [3, 2, 1]
    assert [row.id for row in sort_partitions(df, "id").collect()] == [1, 2, 3]


def test_dataset_size_includes_hidden_and_nested_files(spark, tmp_path):
    for directory in ("deep er/.x/y%/z", "empty"):
        (tmp_path / directory).mkdir(parents=True)
    sizes = {
        "a": 3,
        ".a.crc": 5,
        "_SUCCESS": 0,
        "deep er/_b": 7,
        "deep er/.x/c": 100,
        "deep er/.x/y%/z/d": 1000,
    }
    for name, size in sizes.items():
        (tmp_path / name).write_bytes(b"x" * size)
    assert (
        dataset_size(spark, str(tmp_path))
        == StoragePath(spark, str(tmp_path)).summary_bytes()
        == 1115
    )
    assert dataset_size(spark, str(tmp_path / "empty")) == 0
    assert dataset_size(spark, str(tmp_path / "a")) == 3


def test_measure_datasets_matches_size_on_disk(spark, odd_dir):
    for row in measure_datasets(spark, odd_dir).collect():
        bytes_on_disk = sum(
            file.stat().st_size
            for file in Path(odd_dir, f"{row.dataset}.parquet").iterdir()
        )
        assert (row.size_bytes, row.size_mib, row.write_partitions) == (
            bytes_on_disk,
            1,
            1,
        )


def test_hot_partition_is_split_across_tasks(spark, many_tasks):
    sizes = _partition_row_counts(
        cluster_by_token(with_token(_make_skewed_rows(spark), ["user"]), SPEC, ranges=2)
    )
    assert len(sizes) > 4 and max(sizes) < 0.3 * sum(sizes)


@pytest.mark.parametrize("ranges", [1, 3, 300])
def test_files_hold_disjoint_ranges_in_storage_order(
    spark, many_tasks, configured, tmp_path, ranges
):
    configured(**{"spark.sql.files.maxRecordsPerFile": "400"})
    df = (
        with_token(_make_skewed_rows(spark), ["user"])
        if ranges < 10
        else with_token(_make_skewed_rows(spark, 12), ["user"])
    )
    write_sorted_runs(df, SPEC, str(tmp_path / "runs"), ranges)

    expected = []
    for token, user, item in sorted(
        (plain.long_token(row.user), row.user, row.item) for row in df.collect()
    ):
        range_id = (token + 2**63) * ranges // 2**64
        position = (
            expected[-1][4] + 1 if expected and expected[-1][3] == range_id else 1
        )
        expected.append((user, item, token, range_id, position))
    runs = list_runs(StoragePath(spark, str(tmp_path / "runs")))
    stored_rows = [
        (*row.values(), run.range_id)
        for run in runs
        for file in run.files()
        for row in pq.ParquetFile(str(file).removeprefix("file:")).read().to_pylist()
    ]
    assert stored_rows == [row[:4] for row in expected]
    assert all(run.files() for run in runs)
    assert collect_sorted_tuples(
        with_stored_position(read_runs(spark, str(tmp_path / "runs"), df.schema))
    ) == sorted(expected)


def test_count_preceding_rows_across_partitions(spark, many_tasks):
    df = _make_skewed_rows(spark).withColumn("user", F.nullif("user", F.lit(1)))
    aggregates = {"lowest": (F.min, F.col("item"))}
    counts_df = count_preceding_rows(
        df, ["user"], ["item"], F.col("item") % 3 == 0, aggregates
    )

    items_by_user = {}
    for row in df.collect():
        items_by_user.setdefault(row.user, []).append(row.item)
    expected = [
        dict(
            user=user,
            item=item,
            earlier=sum(other < item and other % 3 == 0 for other in group),
            group_total=sum(other % 3 == 0 for other in group),
            lowest=min(group),
        )
        for user, group in items_by_user.items()
        for item in group
    ]
    assert_same_rows(counts_df, expected)
    assert max(_partition_row_counts(counts_df)) < 0.4 * len(expected)


def test_only_last_bucket_is_partially_filled(spark, many_tasks):
    bucketed_df = with_buckets(
        _make_skewed_rows(spark).filter("user = 0"), ["user"], ["item"], 200
    )
    bucket_stats = collect_sorted_tuples(
        bucketed_df.groupBy("bucket_no", "bucket_count").agg(
            F.count("*"), F.min("item").alias("first")
        )
    )
    assert [row[:3] for row in bucket_stats] == [
        *((bucket_no, 8, 200) for bucket_no in range(7)),
        (7, 8, 115),
    ]
    assert [row[3] for row in bucket_stats] == sorted(row[3] for row in bucket_stats)


@pytest.mark.parametrize("row_bytes", [8, 2**40])
def test_lookup_join_keeps_all_rows_and_spreads_hot_key(spark, many_tasks, row_bytes):
    key_expr = "if(id % 2 = 0, 7, nullif(id % 1200, 1)) AS key"
    df = spark.range(4000, numPartitions=8).selectExpr(key_expr, "1L AS other")
    lookup_tables = {
        "key": spark.range(1000).selectExpr("id AS key", "-id AS value"),
        "other": spark.range(2).toDF("other"),
    }
    joined_df = join_lookup_tables(df, {"key": lookup_tables["key"]}, row_bytes)
    expected = [
        {**row, "value": -row["key"] if row["key"] in range(1000) else None}
        for row in collect_dicts(df)
    ]
    assert_same_rows(joined_df, expected)
    assert_same_rows(join_lookup_tables(df, lookup_tables, row_bytes), expected)
    assert ("SortMergeJoin" in get_physical_plan(joined_df)) == (row_bytes > 8)
    assert max(_partition_row_counts(joined_df)) < 0.5 * len(expected)


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_group(_make_skewed_rows(spark), ["user"], [F.desc("item")], 2)
    assert "Partial" in get_physical_plan(top_df).partition("Exchange")[2]
    assert collect_sorted_tuples(top_df.filter("user = 0")) == [(0, -2, 2), (0, 0, 1)]


def test_lookup_above_broadcast_threshold_uses_shuffled_hash_join(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr("ringload.operators.lookup.BROADCAST_BYTES", 0)
    df = spark.range(4000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 7, nullif(id % 1200, 1)) AS key"
    )
    joined_df = join_lookup_tables(
        df, {"key": spark.range(1000).selectExpr("id AS key", "-id AS value")}, 64
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)
    expected = [
        {**row, "value": -row["key"] if row["key"] in range(1000) else None}
        for row in collect_dicts(df)
    ]
    assert_same_rows(joined_df, expected)
