"""Read Parquet files as a stream and process them in micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ringload.sources.storage import StoragePath

DEFAULT_BATCH_BYTES = 64 * 2**30

# Receives a micro-batch and a batch name that is stable across replays.
BatchHandler = Callable[[DataFrame, str], object]


def stream_parquet(
    spark: SparkSession,
    path: str | StoragePath,
    schema: StructType | str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files under ``path``, with a soft limit of ``batch_bytes`` per micro-batch."""
    source_path = StoragePath(spark, path)
    if source_path.is_file():
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        source_path = source_path.parent / f"{{{source_path.name}}}"
    # Raise maxFileAge, because by default Spark ignores new files with a modification time more than a week old.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="100000d"
    )
    return reader.parquet(str(source_path))


def start_batch_query(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str | StoragePath,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``. Aggregations emit only their updated rows.

    Without an ``interval`` such as ``"1 minute"``, the query stops after processing all available data. To
    resume, restart with the same ``checkpoint``: Spark replays the incomplete batch under the same
    name, and exports that use this name skip any completed work.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a new checkpoint never collides with old export markers.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"stream {query_id} batch {batch_id}")

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", str(checkpoint)
    )
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def process_available_batches(
    stream: DataFrame, handler: BatchHandler, checkpoint: str | StoragePath
) -> None:
    """Process all available data, blocking until the query terminates."""
    start_batch_query(stream, handler, checkpoint).awaitTermination()
