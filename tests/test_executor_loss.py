"""Tests that results and row counts stay exact when shuffle output is lost and stages are retried."""

from functools import partial

import pytest

from ringload import (
    EVEN_KEYS,
    Dataset,
    KeyedTable,
    TableSpec,
    Throttle,
    append_export,
    bulk_export,
)
from tests.losses import losing_shuffle_output
from tests.support import collect_sorted_tuples

EXPORTS = {
    "append": append_export,
    "bulk": partial(
        bulk_export, throttle=Throttle(1000, 2**20), ranges=1, census=EVEN_KEYS
    ),
}


@pytest.mark.parametrize("kind", EXPORTS)
def test_export_recovers_from_lost_shuffle_output(spark, many_tasks, tmp_path, kind):
    df = spark.range(900, numPartitions=3).selectExpr(
        "nullif(id % 300, 0) AS key", "id"
    )
    table = KeyedTable(spark, str(tmp_path), TableSpec("ks", "t", ["key"]))
    with losing_shuffle_output(df, tmp_path) as (source_df, rows_read):
        batch = EXPORTS[kind](Dataset.of(source_df, "rows"), table).batch

    assert rows_read.value > 900
    assert (batch.accepted_rows, batch.stored_rows) == (897, 299)
    assert collect_sorted_tuples(table.read()) == [
        (key, key + 600) for key in range(1, 300)
    ]
    assert collect_sorted_tuples(table.quarantine()) == [
        (None, row_id, "null_key") for row_id in (0, 300, 600)
    ]
