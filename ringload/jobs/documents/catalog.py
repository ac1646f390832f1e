"""Jobs that serialize the catalog to JSON."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.json_encoding import encode_container
from ringload.jobs.common import (
    CATALOG,
    KEYSPACE,
    EDIT_VERSION_COLS,
    input_dataset,
    resolve_output_dir,
    read_input,
)
from ringload.operators.conform import restore_from_json, store_as_json
from ringload.operators.documents import build_documents
from ringload.operators.upsert import latest_by_key
from ringload.operators.validation import split_rejects
from ringload.plans.exports import append_export
from ringload.plans.spec import TableSpec
from ringload.sources.table import KeyedTable

TITLES = TableSpec(KEYSPACE, "catalog_titles", ["sku"])
EDITS = TableSpec(KEYSPACE, "catalog_edits", ["edit_id"])

FEED_FIELDS = (
    "sku",
    "locale",
    "item_id",
    "title",
    "tags",
    "category_paths",
    "price",
    "listed",
    "attrs",
    "pack",
)
PREVIEW_FIELDS = ("sku", "title", "tags", "category_paths", "pack")
NESTED_COLUMNS = ("tags", "category_paths", "pack")


def encode_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct edit as a compact JSON document, including null fields."""
    return _to_json_documents(
        read_input(spark, data_dir, "item_catalog"), FEED_FIELDS, pretty=False
    )


def preview_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each distinct edit as pretty-printed JSON."""
    return _to_json_documents(
        read_input(spark, data_dir, "item_catalog"), PREVIEW_FIELDS, pretty=True
    )


def export_title_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a key-value table with one document per product, mapping each locale to its latest title."""

    def build_title_documents(edits_df: DataFrame) -> DataFrame:
        titles_df = latest_by_key(
            edits_df, CATALOG.primary_key, EDIT_VERSION_COLS, keep=["title"]
        )
        return build_documents(titles_df, ["sku"], "locale", "title").withColumnRenamed(
            "member_count", "locale_count"
        )

    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), TITLES)
    source = (
        input_dataset(spark, data_dir, "item_catalog")
        .transform(
            lambda df: df.select(*CATALOG.primary_key, *EDIT_VERSION_COLS, "title")
        )
        .screen(partial(split_rejects, spec=CATALOG))
        .transform(build_title_documents)
    )
    append_export(source.one_row_per_key(), table, writers=None)
    return table.read()


def archive_nested_columns(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every edit's nested columns as JSON strings, then parse them back into their original types.

    JSON strings can hold values that the store rejects in list columns, so no edit is rejected or altered.
    """
    schema = read_input(spark, data_dir, "item_catalog").schema
    table = KeyedTable(spark, resolve_output_dir(spark, out_dir), EDITS)
    source = input_dataset(spark, data_dir, "item_catalog").transform(
        lambda df: store_as_json(df.select("edit_id", *NESTED_COLUMNS), NESTED_COLUMNS)
    )
    append_export(source.loadable(), table, writers=None)
    restored_df = restore_from_json(
        table.read(), [schema[name] for name in NESTED_COLUMNS]
    )
    return restored_df.select(
        "edit_id",
        "tags",
        "category_paths",
        F.col("pack").isNotNull().alias("has_pack"),
        "pack.*",
    )


def _to_json_documents(
    edits_df: DataFrame, fields: Sequence[str], pretty: bool
) -> DataFrame:
    # Redelivered edits are exact duplicates and serialize identically, so distinct() removes them.
    return edits_df.select(
        "edit_id", encode_container(F.struct(*fields), pretty).alias("doc")
    ).distinct()
