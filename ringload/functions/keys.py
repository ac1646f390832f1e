"""Serialize partition keys to the store's binary format."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ringload.functions.columns import column
from ringload.functions.times import (
    MICROS_PER_MILLI,
    TIME_TYPES,
    epoch_micros,
    floor_div,
)

MAX_KEY_BYTES = 65_535

# Serialized size in bytes of each fixed-width key type.
FIXED_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    LongType: 8,
    FloatType: 4,
    DoubleType: 8,
    DateType: 4,
    TimestampType: 8,
    TimestampNTZType: 8,
}
PARTITION_KEY_TYPES = (*FIXED_WIDTHS, StringType, BinaryType)

# Each component of a composite key is a 2-byte length prefix, the value and a zero terminator byte.
_COMPONENT_OVERHEAD_BYTES = 3


def key_bits(value: Column, data_type: DataType) -> Column:
    """Encode a fixed-width key as a long whose low-order bytes are the serialized key."""
    if isinstance(data_type, DateType):
        return F.unix_date(value).cast("long") + 2**31
    if isinstance(data_type, TIME_TYPES):
        return floor_div(epoch_micros(value, data_type), MICROS_PER_MILLI)
    if isinstance(data_type, FloatType):
        return _ieee_bits(value, "java.lang.Float", "floatToIntBits")
    if isinstance(data_type, DoubleType):
        return _ieee_bits(value, "java.lang.Double", "doubleToLongBits")
    return value.cast("long")


def key_bytes(schema: StructType, partition_key: Sequence[str]) -> Column:
    """Serialize the partition key (big-endian numbers, UTF-8 strings); return null if any component is null."""
    components = [
        _value_bytes(column(name), schema[name].dataType) for name in partition_key
    ]
    if len(components) == 1:
        return components[0]
    length_prefixes = [
        _to_big_endian(_value_length(schema[name]), 2) for name in partition_key
    ]
    terminator = F.lit(b"\x00")
    return F.concat(
        *(
            segment
            for prefix, component in zip(length_prefixes, components)
            for segment in (prefix, component, terminator)
        )
    )


def key_length(schema: StructType, partition_key: Sequence[str]) -> Column:
    """Compute the length of :func:`key_bytes` for a key with no null components, without serializing it."""
    overhead = (
        _COMPONENT_OVERHEAD_BYTES * len(partition_key) if len(partition_key) > 1 else 0
    )
    return sum((_value_length(schema[name]) for name in partition_key), F.lit(overhead))


def _value_length(field: StructField) -> Column:
    width = FIXED_WIDTHS.get(type(field.dataType))
    return F.lit(width) if width else F.octet_length(column(field.name))


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, PARTITION_KEY_TYPES):
        raise TypeError(f"{data_type.simpleString()} cannot be part of a partition key")
    width = FIXED_WIDTHS.get(type(data_type))
    return (
        _to_big_endian(key_bits(value, data_type), width)
        if width
        else value.cast("binary")
    )


def _to_big_endian(number: Column, width: int) -> Column:
    return F.unhex(F.substring(F.lpad(F.hex(number), 16, "0"), -2 * width, 2 * width))


def _ieee_bits(value: Column, java_class: str, method: str) -> Column:
    return F.when(
        value.isNotNull(),
        F.reflect(F.lit(java_class), F.lit(method), value).cast("long"),
    )
