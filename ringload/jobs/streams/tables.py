"""Streaming jobs that incrementally update serving tables from incoming files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringload.jobs.common import (
    KEYSPACE,
    PROFILE_VERSION_COLS,
    SCORING_VERSION_COLS,
    PROFILES,
    RECOMMENDATIONS,
    input_dataset,
    resolve_output_dir,
)
from ringload.jobs.documents.feeds import feedback_schema
from ringload.jobs.models.run_log import MODEL_REGISTRY
from ringload.jobs.streams.inputs import stream_input
from ringload.models.configs import config_registry
from ringload.operators.documents import (
    MALFORMED,
    OK,
    OUTCOME,
    decode_documents,
    clear_decoded_documents,
)
from ringload.operators.upsert import latest_by_key
from ringload.operators.validation import (
    REJECT_REASON,
    ValidationResult,
    split_by_reason,
    split_rejects,
)
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.sources.datasets import Dataset
from ringload.sources.scratch import staged
from ringload.sources.table import KeyedTable
from ringload.streaming.files import (
    DEFAULT_BATCH_BYTES,
    process_available_batches,
    start_batch_query,
)
from ringload.streaming.sinks import make_aggregate_upsert_handler, make_upsert_handler
from ringload.streaming.state import first_seen, state_settings

STREAMED_RECS = replace(
    RECOMMENDATIONS, name="streamed_recs", version_by=(*SCORING_VERSION_COLS, "reasons")
)
# Rows from the initial load have a null export day, so any streamed row takes precedence.
STREAMED_PROFILES = replace(
    PROFILES,
    name="streamed_profiles",
    version_by=("export_day", "updated_at", "segment", "points"),
)
# A configuration's run count increases monotonically, so it can serve as the version column.
STREAMED_MODEL_REGISTRY = replace(
    MODEL_REGISTRY, name="streamed_registry", version_by=("run_count",)
)
# Message ids are already unique. The version column is only set so that all batches can be read in a single scan.
MESSAGES = TableSpec(KEYSPACE, "messages", ["msg_id"], version_by=("sent_at",))
MESSAGE_SCHEMA = feedback_schema("user_id", "item_id", "kind", "dwell_ms")


def follow_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Upsert incoming recommendations. A late-arriving older score never overwrites a newer one."""
    output_dir = resolve_output_dir(spark, out_dir)
    recs = stream_input(spark, data_dir, "user_recs", batch_bytes)
    table = KeyedTable(spark, output_dir, STREAMED_RECS)
    table.define(recs.schema)
    process_available_batches(
        recs, make_upsert_handler(table), output_dir / "checkpoints" / table.spec.name
    )
    return table.read()


def follow_profile_updates(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Load the full profile snapshot once, then upsert incoming updates, changing only the columns they contain."""

    def prepare_initial_load(profiles: DataFrame) -> DataFrame:
        return latest_by_key(profiles, ["user_id"], PROFILE_VERSION_COLS).withColumn(
            "export_day", F.lit(None).cast("date")
        )

    output_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(spark, output_dir, STREAMED_PROFILES)
    profiles = input_dataset(spark, data_dir, "user_profiles").screen(
        partial(split_rejects, spec=PROFILES)
    )
    append_export(
        profiles.transform(prepare_initial_load).one_row_per_key(), table, writers=None
    )
    updates = stream_input(spark, data_dir, "profile_updates", batch_bytes)
    process_available_batches(
        updates,
        make_upsert_handler(table),
        output_dir / "checkpoints" / table.spec.name,
    )
    return table.read().select(
        "user_id", "display_name", "home_region", "segment", "points", "export_day"
    )


def follow_feedback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Deduplicate incoming messages by id, then decode and store them.

    Malformed messages are also deduplicated, and are quarantined with their raw payload.
    """
    output_dir = resolve_output_dir(spark, out_dir)
    table = KeyedTable(spark, output_dir, MESSAGES)
    table_schema = StructType.fromDDL(
        f"msg_id bigint, sent_at timestamp_ntz, {MESSAGE_SCHEMA}"
    )
    table.define(table_schema)

    def split_malformed(decoded: DataFrame) -> ValidationResult:
        accepted, rejected = split_by_reason(
            decoded, F.when(F.col(OUTCOME) != OK, MALFORMED)
        )
        return ValidationResult(
            accepted.select(*table_schema.names),
            rejected.select("msg_id", "sent_at", "payload", REJECT_REASON),
        )

    def process_batch(batch: DataFrame, batch_name: str) -> None:
        decoded = decode_documents(batch, "payload", MESSAGE_SCHEMA)
        with staged(clear_decoded_documents(decoded, "payload"), spark) as messages:
            append_export(
                Dataset.of(messages, batch_name)
                .screen(split_malformed)
                .one_row_per_key(),
                table,
                writers=None,
            )

    stream = stream_input(spark, data_dir, "feedback_messages", batch_bytes)
    with state_settings(spark):
        query = start_batch_query(
            first_seen(stream, ["msg_id"]),
            process_batch,
            output_dir / "checkpoints" / table.spec.name,
        )
    query.awaitTermination()
    return table.read()


def follow_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Upsert ALS configurations into the model registry as runs arrive, and flag those with a successful run."""
    output_dir = resolve_output_dir(spark, out_dir)
    registry = config_registry(stream_input(spark, data_dir, "als_runs", batch_bytes))
    table = KeyedTable(spark, output_dir, STREAMED_MODEL_REGISTRY)
    table.define(registry.schema)
    with state_settings(spark):
        query = start_batch_query(
            registry,
            make_aggregate_upsert_handler(table),
            output_dir / "checkpoints" / table.spec.name,
        )
    query.awaitTermination()
    is_trained = (F.col("success_count") > 0).alias("trained")
    return table.read().select(
        "description", "signature", "run_count", "first_run_id", is_trained
    )
