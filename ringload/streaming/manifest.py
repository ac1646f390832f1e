"""Export a stream by token range and maintain a manifest of cumulative statistics per range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ringload.functions.columns import column, columns
from ringload.functions.tokens import TOKEN, token_range, with_token
from ringload.operators.conform import truncate_timestamps
from ringload.operators.validation import filter_loadable_rows, reject_reason
from ringload.plans.exports import bulk_export
from ringload.sources.datasets import Dataset
from ringload.sources.scratch import staged
from ringload.sources.storage import StoragePath
from ringload.sources.table import KeyedTable
from ringload.streaming.files import start_batch_query
from ringload.streaming.sinks import update_running_totals
from ringload.streaming.state import first_seen, state_settings

MANIFEST_SCHEMA = """
    token_range int, received_rows bigint, table_rows bigint, partition_count bigint, min_token bigint, max_token bigint
"""
_MANIFEST_AGGREGATES = {
    "received_rows": F.sum,
    "table_rows": F.sum,
    "partition_count": F.sum,
    "min_token": F.min,
    "max_token": F.max,
}

_KIND = "_kind"
_ROW = "row"
_NEW_KEY = "key"
_NEW_PARTITION = "partition"


def start_export_with_manifest(
    stream: DataFrame,
    table: KeyedTable,
    manifest: KeyedTable,
    ranges: int,
    checkpoint: StoragePath,
    interval: str | None = None,
) -> StreamingQuery:
    """Export each micro-batch as sorted runs and update ``manifest``, a table keyed by ``token_range``.

    The manifest counts valid rows (including duplicates), distinct keys and distinct partitions across all
    batches. Streaming state identifies new keys and partitions, so earlier batches are never reread. Set
    ``version_by`` on ``table`` so that the retained rows do not depend on arrival order.
    """
    spec = table.spec
    manifest.define(StructType.fromDDL(MANIFEST_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        with staged(batch_df, table.spark) as staged_df:
            data_df = staged_df.filter(F.col(_KIND) == _ROW).drop(_KIND)
            bulk_export(
                Dataset.of(data_df, batch_name), table, throttle=None, ranges=ranges
            )
            valid_df = staged_df.filter(
                (F.col(_KIND) != _ROW) | reject_reason(data_df.schema, spec).isNull()
            )
            update_running_totals(
                _figures(with_token(valid_df, spec.partition_key), ranges),
                batch_name,
                manifest,
                _MANIFEST_AGGREGATES,
            )

    # Represent a partition as a key with null clustering columns, so one state store can deduplicate both.
    key_struct = F.struct(F.lit(_NEW_KEY).alias(_KIND), *columns(spec.primary_key))
    partition_struct = F.struct(
        F.lit(_NEW_PARTITION).alias(_KIND),
        *columns(spec.partition_key),
        *(F.when(F.lit(False), column(name)).alias(name) for name in spec.clustering),
    )
    keys_df = truncate_timestamps(
        filter_loadable_rows(stream, spec), spec.primary_key
    ).select(F.inline(F.array(key_struct, partition_struct)))
    tagged_df = stream.withColumn(_KIND, F.lit(_ROW)).unionByName(
        first_seen(keys_df, keys_df.columns), allowMissingColumns=True
    )
    with state_settings(stream.sparkSession):
        return start_batch_query(tagged_df, process_batch, checkpoint, interval)


def _figures(tagged_df: DataFrame, ranges: int) -> DataFrame:
    kind_by_metric = {
        "received_rows": _ROW,
        "table_rows": _NEW_KEY,
        "partition_count": _NEW_PARTITION,
    }
    return tagged_df.select(
        token_range(F.col(TOKEN), ranges).alias("token_range"),
        *(
            (F.col(_KIND) == kind).cast("long").alias(metric)
            for metric, kind in kind_by_metric.items()
        ),
        F.col(TOKEN).alias("min_token"),
        F.col(TOKEN).alias("max_token"),
    )
