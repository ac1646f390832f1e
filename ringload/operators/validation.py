"""Identify rows that the store would reject, and repair them where possible."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

from ringload.functions.columns import any_null, any_of, column
from ringload.functions.keys import MAX_KEY_BYTES, key_length
from ringload.plans.spec import TableSpec

REJECT_REASON = "reject_reason"

NULL_KEY = "null_key"
EMPTY_PARTITION_KEY = "empty_partition_key"
KEY_TOO_LONG = "key_too_long"
NULL_ELEMENT = "null_element"
NULL_VALUE = "null_value"

COLLECTION_TYPES = (ArrayType, MapType)


class ValidationResult(NamedTuple):
    """The accepted rows, and the rejected rows with their ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame | None


def key_reject_reason(schema: StructType, spec: TableSpec) -> Column:
    """Return the reason the store would reject a row's primary key, or null if the key is valid."""
    spec.require_columns(schema.names)
    key_bytes = key_length(schema, spec.partition_key)
    return (
        F.when(any_null(spec.primary_key), NULL_KEY)
        .when(key_bytes == 0, EMPTY_PARTITION_KEY)
        .when(key_bytes > MAX_KEY_BYTES, KEY_TOO_LONG)
    )


def reject_reason(schema: StructType, spec: TableSpec, strict: bool = False) -> Column:
    """Return the reason for the first check a row fails, or null if the row is loadable.

    Key checks come first, followed by ``null_element``: a null at any depth inside an array or map. A
    non-key column may itself be null, except that ``strict`` also rejects null strings and null arrays.
    """
    collection_fields = [
        field for field in schema if isinstance(field.dataType, COLLECTION_TYPES)
    ]
    has_nested_null = any_of(
        has_null_element(column(field.name), field.dataType)
        for field in collection_fields
    )
    reason = key_reject_reason(schema, spec).when(has_nested_null, NULL_ELEMENT)
    if strict:
        required_cols = [
            field.name
            for field in schema
            if isinstance(field.dataType, (StringType, ArrayType))
        ]
        reason = reason.when(any_null(required_cols), NULL_VALUE)
    return reason


def split_by_reason(rows: DataFrame, reason: Column) -> ValidationResult:
    """Split rows by whether ``reason`` is null. Every input row appears in exactly one of the two outputs."""
    return ValidationResult(
        rows.filter(reason.isNull()),
        rows.filter(reason.isNotNull()).withColumn(REJECT_REASON, reason),
    )


def split_rejects(
    rows: DataFrame, spec: TableSpec, strict: bool = False
) -> ValidationResult:
    """Split the input into accepted and rejected rows (see :func:`reject_reason`)."""
    return split_by_reason(rows, reject_reason(rows.schema, spec, strict))


def filter_loadable_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Return only the rows that an export to this table would accept."""
    return rows.filter(reject_reason(rows.schema, spec).isNull())


def has_null_element(value: Column, data_type: ArrayType | MapType) -> Column:
    """Check whether an array or map contains a null at any depth. Never true if the collection itself is null.

    The common cases avoid ``exists``, whose lambda would exclude the filter from whole-stage codegen.
    """
    if isinstance(data_type, MapType):
        return has_null_element(F.map_values(value), ArrayType(data_type.valueType))
    element_type = data_type.elementType
    if isinstance(element_type, ArrayType):
        # flatten returns null if any inner array is null.
        return value.isNotNull() & (
            F.flatten(value).isNull() | has_null_element(F.flatten(value), element_type)
        )
    if isinstance(element_type, MapType):
        return F.exists(
            value,
            lambda element: element.isNull() | has_null_element(element, element_type),
        )
    if isinstance(element_type, StructType):
        return F.exists(value, lambda element: element.isNull())
    return (F.size(value) > 0) & F.get(F.sort_array(value), 0).isNull()


def drop_null_elements(rows: DataFrame) -> DataFrame:
    """Remove null elements, null inner arrays and null-valued map entries, preserving order."""
    collection_fields = [
        field for field in rows.schema if isinstance(field.dataType, COLLECTION_TYPES)
    ]
    return rows.withColumns(
        {
            field.name: _remove_nested_nulls(column(field.name), field.dataType)
            for field in collection_fields
        }
    )


def repair_rejects(quarantine_df: DataFrame) -> DataFrame:
    """Return the quarantined rows that were rejected for ``null_element``, with the null elements removed."""
    return drop_null_elements(
        quarantine_df.filter(F.col(REJECT_REASON) == NULL_ELEMENT).drop(REJECT_REASON)
    )


def _remove_nested_nulls(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return F.transform(
            F.array_compact(value),
            lambda element: _remove_nested_nulls(element, data_type.elementType),
        )
    if isinstance(data_type, MapType):
        filtered_map = F.map_filter(value, lambda _, element: element.isNotNull())
        return F.transform_values(
            filtered_map,
            lambda _, element: _remove_nested_nulls(element, data_type.valueType),
        )
    return value
