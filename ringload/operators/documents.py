"""Decode, explode, profile and build JSON document columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StructType

from ringload.functions.columns import column, columns, once
from ringload.functions.encodings import (
    DETECT,
    decode_text,
    detect_encoding,
    detect_bom_encoding,
)
from ringload.functions.json_decoding import decode_json, json_members, member_fields
from ringload.functions.json_encoding import encode_container

OUTCOME = "outcome"
OK = "ok"
MISSING = "missing"
BAD_ENCODING = "bad_encoding"
MALFORMED = "malformed"


def decode_documents(
    df: DataFrame,
    document_col: str,
    schema: StructType | str,
    strict: bool = False,
    charset: str = "UTF-8",
) -> DataFrame:
    """Parse the JSON object in a string or binary column, adding its fields and an ``outcome``.

    The outcome is ``missing`` for a null document, ``bad_encoding`` for bytes that are invalid in
    their encoding, ``malformed`` for text that fails to parse, and ``ok`` otherwise. The fields are
    null unless it is ``ok``. With ``strict``, any other outcome fails the job. ``charset`` is passed
    to ``decode_text``.
    """
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    raw_doc = column(document_col)
    is_binary = isinstance(df.schema[document_col].dataType, BinaryType)
    text_df = df.withColumn(
        "_text", once(decode_text(raw_doc, charset)) if is_binary else raw_doc
    )
    decoded_df = text_df.withColumn(
        "_decoded", once(decode_json(F.col("_text"), schema, strict))
    )
    outcome = (
        F.when(raw_doc.isNull(), MISSING)
        .when(F.col("_text").isNull(), BAD_ENCODING)
        .when(F.col("_decoded").isNull(), MALFORMED)
        .otherwise(OK)
    )
    return decoded_df.select(*columns(df.columns), outcome.alias(OUTCOME), "_decoded.*")


def recover_documents(df: DataFrame, document_col: str) -> DataFrame:
    """Decode a binary JSON column of unknown encoding, detecting the encoding from the bytes alone.

    Adds ``encoding``, ``has_mark`` (whether there is a byte-order mark), ``doc`` (the text without the BOM),
    ``is_object`` and an ``outcome``: ``missing``, ``bad_encoding``, or ``ok`` if the bytes decoded to text.
    """
    raw_doc = column(document_col)
    encoding_cols = {
        "encoding": detect_encoding(raw_doc),
        "has_mark": detect_bom_encoding(raw_doc).isNotNull(),
    }
    text_df = df.withColumns(encoding_cols).withColumn(
        "doc", once(decode_text(raw_doc, DETECT))
    )
    outcome = (
        F.when(raw_doc.isNull(), MISSING)
        .when(F.col("doc").isNull(), BAD_ENCODING)
        .otherwise(OK)
    )
    return text_df.withColumns(
        {"is_object": json_members(F.col("doc")).isNotNull(), OUTCOME: outcome}
    )


def clear_decoded_documents(
    decoded_df: DataFrame, document_col: str, also: Column | None = None
) -> DataFrame:
    """Null out the raw document where decoding succeeded, unless ``also`` is true, so that rejected rows keep it."""
    keep_raw = F.col(OUTCOME) != OK
    return decoded_df.withColumn(
        document_col,
        F.when(keep_raw if also is None else keep_raw | also, column(document_col)),
    )


def explode_json_members(df: DataFrame, document_col: str) -> DataFrame:
    """Explode each JSON object into one row per top-level member, dropping the document column.

    Anything other than a single valid JSON object produces no rows. See ``member_fields`` for the columns.
    """
    other_cols = columns(name for name in df.columns if name != document_col)
    members_df = df.select(
        *other_cols, F.explode(json_members(column(document_col))).alias("_member")
    )
    return members_df.withColumns(member_fields(F.col("_member"))).drop("_member")


def profile_json_fields(
    df: DataFrame, document_col: str, timestamp_col: str
) -> DataFrame:
    """Return the document count and first and last seen times for each top-level field name and JSON type."""
    return (
        explode_json_members(df, document_col)
        .groupBy("field_name", "json_type")
        .agg(
            F.count("*").alias("document_count"),
            F.min(column(timestamp_col)).alias("first_seen"),
            F.max(column(timestamp_col)).alias("last_seen"),
        )
    )


def build_documents(
    df: DataFrame, key: Sequence[str], name: str, value_col: str
) -> DataFrame:
    """Aggregate each key's ``name`` and ``value_col`` pairs into a JSON object ``doc``, with its ``member_count``.

    Members are sorted by the UTF-8 bytes of their names. Requires one row per key and name, so a group
    is exactly as large as the document it produces.
    """
    entry = F.struct(column(name), column(value_col))
    members = F.map_from_entries(F.sort_array(F.collect_list(entry)))
    grouped_df = df.groupBy(*columns(key)).agg(members.alias("_members"))
    return grouped_df.select(
        *columns(key),
        encode_container(F.col("_members")).alias("doc"),
        F.size("_members").alias("member_count")
    )
