"""Jobs that parse feedback messages and saved sessions from potentially malformed JSON."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.columns import any_null
from ringload.jobs.common import (
    KEYSPACE,
    get_delivery_throttle,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.operators.documents import (
    MALFORMED,
    OK,
    OUTCOME,
    decode_documents,
    explode_json_members,
    profile_json_fields,
    clear_decoded_documents,
    recover_documents,
)
from ringload.operators.validation import (
    ValidationResult,
    key_reject_reason,
    split_by_reason,
)
from ringload.plans.exports import bulk_export
from ringload.plans.spec import TableSpec
from ringload.sources.outputs import write_once
from ringload.sources.scratch import materialize
from ringload.sources.storage import StoragePath
from ringload.sources.table import KeyedTable

FEEDBACK_FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "kind": "string",
    "dwell_ms": "int",
    "tags": "array<string>",
    "context": "struct<device: string, page: int>",
}
SESSION_SCHEMA = "step int, cart array<string>, coupon string"
FEEDBACK = TableSpec(KEYSPACE, "feedback", ["user_id"], ["item_id"])


def feedback_schema(*field_names: str) -> str:
    """Return the DDL schema for the given feedback fields. Omitted fields are not validated during parsing."""
    return ", ".join(f"{name} {FEEDBACK_FIELDS[name]}" for name in field_names)


def decode_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse each distinct message into typed columns, flagging malformed ones and persisting their raw payload.

    With ``strict``, the first malformed message fails the job instead.
    """
    messages_df = (
        read_input(spark, data_dir, "feedback_messages")
        .select("msg_id", "payload")
        .distinct()
    )
    decoded_df = decode_documents(
        messages_df, "payload", feedback_schema(*FEEDBACK_FIELDS), strict
    )
    stored_df = _write_partitioned_by_outcome(
        decoded_df, "payload", resolve_output_dir(spark, out_dir) / "feedback"
    )
    top_level_cols = [name for name in FEEDBACK_FIELDS if name != "context"]
    return stored_df.select(
        "msg_id",
        (F.col(OUTCOME) != OK).alias("malformed"),
        *top_level_cols,
        "context.*",
    )


def decode_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse session blobs, distinguishing encoding errors from malformed JSON. Failed rows retain their raw bytes."""
    sessions_df = read_input(spark, data_dir, "session_blobs").select(
        "blob_id", "doc_bytes"
    )
    decoded_df = decode_documents(sessions_df, "doc_bytes", SESSION_SCHEMA)
    stored_df = _write_partitioned_by_outcome(
        decoded_df, "doc_bytes", resolve_output_dir(spark, out_dir) / "sessions"
    )
    return stored_df.select("blob_id", OUTCOME, "step", "cart", "coupon")


def recover_sessions(sessions_df: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Recover the text of sessions saved in any Unicode encoding. Undecodable rows retain their raw bytes."""
    recovered_df = recover_documents(
        sessions_df.select("blob_id", "doc_bytes"), "doc_bytes"
    )
    stored_df = _write_partitioned_by_outcome(
        recovered_df,
        "doc_bytes",
        resolve_output_dir(sessions_df.sparkSession, out_dir) / "session_texts",
    )
    return stored_df.select("blob_id", "encoding", "has_mark", "doc", "is_object")


def feedback_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each message into its top-level JSON members with their types and values, regardless of schema."""
    messages_df = (
        read_input(spark, data_dir, "feedback_messages")
        .select("msg_id", "payload")
        .distinct()
    )
    return explode_json_members(messages_df, "payload")


def feedback_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's field names and types to show what schema-based parsing would ignore or reject."""
    field_stats_df = profile_json_fields(
        read_input(spark, data_dir, "feedback_messages").distinct(),
        "payload",
        "sent_at",
    )
    column_renames = {
        "document_count": "message_count",
        "first_seen": "first_sent",
        "last_seen": "last_sent",
    }
    return field_stats_df.withColumnsRenamed(column_renames).withColumn(
        "known", F.col("field_name").isin(*FEEDBACK_FIELDS)
    )


def export_latest_feedback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Bulk-export the latest feedback per user and item. Malformed messages and null keys are quarantined."""

    def decode_and_validate(messages_df: DataFrame) -> ValidationResult:
        decoded_df = decode_documents(
            messages_df.distinct(),
            "payload",
            feedback_schema("user_id", "item_id", "kind"),
        )
        # Decoding is expensive, so materialize the result and reuse it for both the table and the quarantine.
        decoded_df = materialize(
            clear_decoded_documents(
                decoded_df, "payload", also=any_null(FEEDBACK.primary_key)
            )
        )
        reason = F.when(F.col(OUTCOME) != OK, MALFORMED).otherwise(
            key_reject_reason(decoded_df.schema, FEEDBACK)
        )
        valid_df, rejected_df = split_by_reason(decoded_df, reason)
        return ValidationResult(
            valid_df.select("user_id", "item_id", "kind", "msg_id", "sent_at"),
            rejected_df.drop(OUTCOME),
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), FEEDBACK)
    source = input_dataset(spark, data_dir, "feedback_messages").screen(
        decode_and_validate, version="1"
    )
    bulk_export(
        source, table, get_delivery_throttle(spark), order_by=("sent_at", "msg_id")
    )
    return table.read()


def _write_partitioned_by_outcome(
    decoded_df: DataFrame, document_col: str, path: StoragePath
) -> DataFrame:
    """Write rows partitioned by outcome in a single pass. All partitions except ``outcome=ok`` form the quarantine."""
    return write_once(clear_decoded_documents(decoded_df, document_col), path, OUTCOME)
