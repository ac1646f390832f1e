from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ringload.llm.frames import (
    INPUT_PARTITIONS_SETTING,
    SHUFFLE_CLEANUP_SETTING,
    Workspace,
    keep,
    read_table,
)
from ringload.sources.scratch import get_scratch_dir


def list_staging_dirs(spark):
    return list(
        Path(str(get_scratch_dir(spark)).removeprefix("file:")).glob("staging-*")
    )


def test_workspace_deletes_tables_on_release_and_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(ZeroDivisionError), Workspace(spark) as workspace:
        first_df = workspace.save(spark.range(3))
        second_df = workspace.save(spark.range(5))
        workspace.release(first_df)
        assert len(list_staging_dirs(spark)) == 1 and second_df.count() == 5
        raise ZeroDivisionError
    assert (
        not list_staging_dirs(spark)
        and spark.conf.getAll.items() >= original_conf.items()
    )


def test_save_truncates_lineage(spark):
    with Workspace(spark) as workspace:
        saved_df = workspace.save(
            spark.range(100).groupBy((F.col("id") % 3).alias("rest")).count()
        )
        assert (
            "Exchange" not in saved_df._jdf.queryExecution().executedPlan().toString()
        )
        assert sorted(map(tuple, saved_df.collect())) == [(0, 34), (1, 33), (2, 33)]


def test_owned_tables_are_deleted_with_their_workspace(spark):
    with Workspace(spark) as workspace:
        with workspace.owning():
            owned_df = keep(spark.range(3))
        assert len(list_staging_dirs(spark)) == 1
        unowned_df = keep(owned_df)
    assert not list_staging_dirs(spark) and unowned_df.count() == 3


def test_keep_respects_disabled_shuffle_cleanup(spark, configured, monkeypatch):
    cleanup_settings = []
    original_write = DataFrameWriter.parquet

    def record_setting_and_write(writer, path):
        cleanup_settings.append(spark.conf.get(SHUFFLE_CLEANUP_SETTING))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_setting_and_write)
    keep(spark.range(1))
    configured(**{SHUFFLE_CLEANUP_SETTING: "false"})
    keep(spark.range(1))
    assert cleanup_settings == ["true", "false"]


def test_read_table_repartitions_only_when_configured(spark, configured, tmp_path):
    spark.range(1000).coalesce(1).write.parquet(str(tmp_path / "a b/rows.parquet"))

    def get_partition_sizes():
        df = read_table(spark, str(tmp_path / "a b"), "rows")
        return [
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        ]

    assert get_partition_sizes() == [1000]
    configured(**{INPUT_PARTITIONS_SETTING: "5"})
    assert sum(sizes := get_partition_sizes()) == 1000 and len(sizes) == 5
