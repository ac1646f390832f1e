import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ringload import build_session
from tests.support import get_data_dir

# Maps each input table to its non-nullable columns and whether the first of them is a unique key.
INPUTS = {
    "user_recs": ((), False),
    "item_ratings": ((), False),
    "item_catalog": (("edit_id",), False),
    "user_profiles": ((), False),
    "profile_updates": (("export_day",), False),
    "feedback_messages": (("msg_id",), False),
    "session_blobs": (("blob_id",), True),
    "storage_listing": (("object_path", "is_folder"), True),
    "lineitem": (("l_orderkey",), False),
}
UNALTERED_INPUTS = ("als_runs", "ring_tokens")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", settings)


@pytest.fixture
def configured(spark):
    """Yield a function that overrides Spark SQL settings for the duration of one test."""
    original_settings = {}

    def set_conf(**settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configured):
    """Disable partition coalescing and auto-broadcast joins, so small inputs span multiple tasks as large ones do."""
    configured(
        **{
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the smallest tables with extra nulls and duplicates, in random order, as three part files each."""
    data_dir = tmp_path_factory.mktemp("odd")
    rng = random.Random(5)
    for name in (*INPUTS, *UNALTERED_INPUTS):
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        rows = table.to_pylist()
        if name in INPUTS:
            required_cols, has_unique_key = INPUTS[name]
            nullable_cols = [
                column for column in table.column_names if column not in required_cols
            ]
            has_id = (
                required_cols[:1] == tuple(table.column_names[:1])
                and name != "lineitem"
            )
            for row in rows:
                # Seed by ID, because rows that share an ID must remain exact duplicates.
                row_rng = random.Random(str(row[required_cols[0]])) if has_id else rng
                if row_rng.random() < 0.1:
                    row[row_rng.choice(nullable_cols)] = None
            rows += [] if has_unique_key else rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        _write_part_files(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet", 3
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty copy of each input table, except ``ring_tokens``, which keeps its rows."""
    data_dir = tmp_path_factory.mktemp("empty")
    for name in (*INPUTS, *UNALTERED_INPUTS):
        table = pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        pq.write_table(
            table if name == "ring_tokens" else table.slice(0, 0),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def _write_part_files(table: pa.Table, directory: Path, num_files: int) -> None:
    directory.mkdir()
    rows_per_file = -(-table.num_rows // num_files)
    for index in range(num_files):
        pq.write_table(
            table.slice(index * rows_per_file, rows_per_file),
            directory / f"part-{index}.parquet",
        )
