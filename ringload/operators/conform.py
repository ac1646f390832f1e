"""Convert columns to and from the types that the target store supports."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from ringload.functions.columns import column
from ringload.functions.json_encoding import encode_container, encode_json
from ringload.functions.times import TIME_TYPES, epoch_micros, floor_to_millis

_Conversion = Callable[[Column, DataType], Column]


def conform_columns(rows: DataFrame) -> DataFrame:
    """Serialize structs to JSON and truncate timestamps to milliseconds, leaving everything else unchanged."""
    return truncate_timestamps(encode_structs(rows))


def encode_structs(rows: DataFrame) -> DataFrame:
    """Serialize structs to JSON strings, including those nested in arrays and map values."""
    return _convert_columns(
        rows, rows.columns, (StructType,), lambda value, _: encode_container(value)
    )


def truncate_timestamps(
    rows: DataFrame,
    col_names: Iterable[str] | None = None,
    unless: Column | None = None,
) -> DataFrame:
    """Floor timestamps in ``col_names`` (default: all) to the store's milliseconds, except where ``unless`` is true."""

    def truncate(timestamp: Column, data_type: DataType) -> Column:
        truncated = floor_to_millis(timestamp, data_type)
        return (
            truncated
            if unless is None
            else F.when(unless, timestamp).otherwise(truncated)
        )

    return _convert_columns(
        rows, rows.columns if col_names is None else col_names, TIME_TYPES, truncate
    )


def to_utc_timestamps(rows: DataFrame) -> DataFrame:
    """Interpret timezone-naive timestamps as UTC, for sinks that support only timezone-aware timestamps."""
    return _convert_columns(
        rows,
        rows.columns,
        (TimestampNTZType,),
        lambda value, data_type: F.timestamp_micros(epoch_micros(value, data_type)),
    )


def store_as_json(rows: DataFrame, col_names: Iterable[str]) -> DataFrame:
    """Serialize whole columns to JSON to preserve values that the store does not support, such as null elements."""
    return rows.withColumns({name: encode_json(column(name)) for name in col_names})


def restore_from_json(rows: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Parse nested columns serialized by :func:`store_as_json`. Corrupt JSON fails the job."""
    options = {"mode": "FAILFAST"}
    return rows.withColumns(
        {
            field.name: F.from_json(column(field.name), field.dataType, options)
            for field in fields
        }
    )


def _convert_columns(
    rows: DataFrame,
    col_names: Iterable[str],
    types: tuple[type, ...],
    conversion: _Conversion,
) -> DataFrame:
    def needs_conversion(data_type: DataType) -> bool:
        if isinstance(data_type, ArrayType):
            return needs_conversion(data_type.elementType)
        return (
            needs_conversion(data_type.valueType)
            if isinstance(data_type, MapType)
            else isinstance(data_type, types)
        )

    def convert(value: Column, data_type: DataType) -> Column:
        if isinstance(data_type, ArrayType):
            return F.transform(
                value, lambda element: convert(element, data_type.elementType)
            )
        if isinstance(data_type, MapType):
            return F.transform_values(
                value, lambda _, element: convert(element, data_type.valueType)
            )
        return conversion(value, data_type)

    fields = [rows.schema[name] for name in col_names]
    converted_cols = {
        field.name: convert(column(field.name), field.dataType)
        for field in fields
        if needs_conversion(field.dataType)
    }
    return rows.withColumns(converted_cols) if converted_cols else rows
