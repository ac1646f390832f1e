"""Decode JSON strings into typed values, with strict syntax validation and lenient scalar coercion.

``from_json`` alone is not enough: it ignores trailing content, rejects ``"5"`` and ``1.5`` as integers,
reformats numbers that it reads as strings, and accepts an object for a string field. A regex therefore
first adds a type marker to each string and number, turning ``"ab"`` into ``"|ab"`` and ``1.50`` into
``"1.50|"``. ``from_json`` then validates the syntax and parses one nesting level at a time into *raw
values*, strings whose first character identifies their JSON type, which SQL expressions then convert.
Everything runs in the JVM. Documents that ``from_json`` is known to parse correctly take a fast path without markers.
"""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from ringload.functions.columns import any_of, bind, quoted
from ringload.functions.encodings import decode_text
from ringload.functions.times import epoch_micros

_TYPE_MARKER = "|"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
# An unterminated string is matched in full to avoid rescanning it, and keeps an unbalanced quote so that it
# stays malformed. A number followed by a colon is skipped, because quoting would turn it into a valid key.
_SCALAR_PATTERN = rf'(?s)"({_STRING_BODY_PATTERN})"|("{_STRING_BODY_PATTERN})|({_NUMBER_PATTERN})(?!\s*+:)'
_MARKED_SCALAR_PATTERN = rf'(?s)(")\|({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN})\|"'

# Sentinel used in the JSON wrapper around each document. It is randomized per process so that no
# document can contain it and close the wrapper early.
_END_SENTINEL = uuid4().hex[:16]
_CORRUPT_RECORD_COL = "fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COL,
}
_OBJECT_TYPES = (StructType, MapType)
_GENERIC_OBJECT_TYPE = MapType(StringType(), StringType())
# Types that from_json either parses correctly or reports as corrupt; for strings, see _may_be_coerced_to_string.
_FAST_PATH_TYPES = (IntegerType, LongType, BooleanType, StringType)
_MAX_LONG_DIGITS = 19
_TIME_WITH_OFFSET_PATTERN = r":.*[Z+-]"


def decode_json(
    text: Column, data_type: DataType | str, strict: bool = False
) -> Column:
    """Decode a single JSON value as ``data_type``. Malformed input yields null, or raises if ``strict``.

    Keys must match exactly. Unknown keys are ignored, missing keys yield null, and duplicate keys keep
    the last value. Integers may be quoted, and fractions are truncated toward zero. String fields accept
    numbers and booleans verbatim. Input is malformed if it is null or anything but one standard
    JSON value, if a field has the wrong type, or if a number overflows. It is also malformed if it
    exceeds Spark's parser limits, even in an ignored field: about 1,000 levels of nesting,
    50,000 characters in a key and 20 million in a string.
    """
    if isinstance(data_type, str):
        data_type = DataType.fromDDL(data_type)
    marked_json = _add_type_markers(text)
    if isinstance(data_type, _OBJECT_TYPES):
        value = bind(
            _parse_single_object(marked_json, _shallow_schema(data_type)),
            lambda raw_values: _build_container(raw_values, data_type),
        )
    else:
        value = bind(
            _parse_single_value(marked_json),
            lambda raw_value: _convert(raw_value, data_type),
        )
    if isinstance(data_type, StructType) and _supports_fast_path(data_type):
        value = F.coalesce(_decode_fast_path(text, data_type), value)
    if not strict:
        return value
    message = F.concat(F.lit("malformed JSON: "), F.coalesce(text, F.lit("<null>")))
    return F.coalesce(value, F.raise_error(message))


def decode_json_bytes(
    data: Column,
    data_type: DataType | str,
    strict: bool = False,
    charset: str = "UTF-8",
) -> Column:
    """Like :func:`decode_json`, but for a binary column (see ``decode_text``)."""
    return decode_json(decode_text(data, charset), data_type, strict)


def json_to_map(
    text: Column, value_type: DataType | str = "variant", strict: bool = False
) -> Column:
    """Decode a JSON object as a map from string keys to ``value_type``, which defaults to variant."""
    if isinstance(value_type, str):
        value_type = DataType.fromDDL(value_type)
    return decode_json(text, MapType(StringType(), value_type), strict)


def json_members(text: Column) -> Column:
    """Return the top-level members of a JSON object of unknown schema, or null if the input is not a single object.

    Explode the array and pass each member to :func:`member_fields`.
    """
    return _deduplicate_members(
        _parse_single_object(_add_type_markers(text), _GENERIC_OBJECT_TYPE)
    )


def member_fields(member: Column) -> dict[str, Column]:
    """Return a member's name, JSON type, and value as text (strings and booleans), as a number and as JSON."""
    raw_value = member["value"]
    return {
        "field_name": _string_value(member["key"]),
        "json_type": _json_type(raw_value),
        "text_value": F.when(_is_string(raw_value), _string_value(raw_value)).when(
            _is_boolean(raw_value), raw_value
        ),
        "number_value": F.when(
            _is_number(raw_value), _number_text(raw_value).cast("double")
        ),
        "value_json": _to_json_text(raw_value),
    }


def _supports_fast_path(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_supports_fast_path(field.dataType) for field in data_type)
    return (
        _supports_fast_path(data_type.elementType)
        if isinstance(data_type, ArrayType)
        else type(data_type) in _FAST_PATH_TYPES
    )


def _decode_fast_path(text: Column, data_type: StructType) -> Column:
    """Decode directly with ``from_json``, which is much faster; return null wherever the result could be wrong."""

    def null_if_coerced(parsed: Column) -> Column:
        may_be_coerced = F.coalesce(
            _may_be_coerced_to_string(parsed, data_type), F.lit(False)
        )
        return F.when(~may_be_coerced, parsed.dropFields(quoted(_END_SENTINEL)))

    return bind(_parse_single_object(text, data_type.toNullable()), null_if_coerced)


def _may_be_coerced_to_string(value: Column, data_type: DataType) -> Column:
    """Check whether any string in the value starts like a number, array or object and may have been coerced from one."""
    if isinstance(data_type, StructType):
        candidate_fields = (
            field
            for field in data_type
            if not isinstance(field.dataType, (IntegralType, BooleanType))
        )
        return any_of(
            _may_be_coerced_to_string(value[field.name], field.dataType)
            for field in candidate_fields
        )
    if isinstance(data_type, ArrayType):
        return F.exists(
            value,
            lambda element: _may_be_coerced_to_string(element, data_type.elementType),
        )
    if isinstance(data_type, StringType):
        # A number that overflows a double is returned as Infinity in quotes.
        return F.contains(F.lit('{[-0123456789"'), F.substring(value, 1, 1))
    return F.lit(False)


def _add_type_markers(text: Column) -> Column:
    return F.regexp_replace(text, _SCALAR_PATTERN, f'"$3{_TYPE_MARKER}$1$2"')


def _parse_single_object(text: Column, schema: DataType) -> Column:
    """Parse the input as exactly one JSON object; return null for anything else."""
    if isinstance(schema, StructType):
        schema = StructType([*schema.fields, StructField(_END_SENTINEL, StringType())])
    return _parse_with_sentinel(
        text,
        schema,
        f'{{"{_END_SENTINEL}":""}}',
        lambda last: last[_END_SENTINEL].isNotNull(),
    )


def _parse_single_value(text: Column) -> Column:
    """Parse the input as exactly one JSON value and return it as a raw value; return null for anything else."""
    return _parse_with_sentinel(
        text, StringType(), f'"{_END_SENTINEL}"', lambda last: last == _END_SENTINEL
    )


def _parse_with_sentinel(
    text: Column,
    schema: DataType,
    sentinel: str,
    is_sentinel: Callable[[Column], Column],
) -> Column:
    """Parse the input as the first of two array elements. It is a single complete value if the second is ``sentinel``."""
    wrapper_schema = (
        StructType()
        .add(_END_SENTINEL, ArrayType(schema))
        .add(_CORRUPT_RECORD_COL, StringType())
    )
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_END_SENTINEL}":['), text, F.lit(f",{sentinel}]}}")),
        wrapper_schema,
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(wrapper: Column) -> Column:
        # Spark returns partial results on a syntax error and reports it only in the corrupt record column.
        values = wrapper[_END_SENTINEL]
        return F.when(
            wrapper[_CORRUPT_RECORD_COL].isNull()
            & (F.size(values) == 2)
            & is_sentinel(F.get(values, 1)),
            values[0],
        )

    return bind(parsed, unwrap)


def _shallow_schema(data_type: DataType) -> DataType:
    """Return the schema that parses one nesting level of a container into raw values."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(_TYPE_MARKER + name, StringType()) for name in data_type.names]
        )
    return (
        _GENERIC_OBJECT_TYPE
        if isinstance(data_type, MapType)
        else ArrayType(StringType())
    )


def _convert(raw_value: Column, data_type: DataType) -> Column:
    """Convert a raw value to ``data_type``; return null if it is null or cannot be converted."""
    if isinstance(data_type, (*_OBJECT_TYPES, ArrayType)):
        opening_bracket = "{" if isinstance(data_type, _OBJECT_TYPES) else "["
        value = bind(
            F.from_json(raw_value, _shallow_schema(data_type)),
            lambda raw_values: _build_container(raw_values, data_type),
        )
        return F.when(raw_value.startswith(opening_bracket), value)
    if isinstance(data_type, StringType):
        return _scalar_text(raw_value).when(_is_boolean(raw_value), raw_value)
    if isinstance(data_type, IntegralType):
        return _parse_integer(raw_value).try_cast(data_type)
    if isinstance(data_type, FractionalType):
        return _scalar_text(raw_value).try_cast(data_type)
    if isinstance(data_type, BooleanType):
        return F.when(_is_boolean(raw_value), raw_value == "true")
    if isinstance(data_type, BinaryType):
        return F.when(
            _is_string(raw_value),
            F.try_to_binary(_string_value(raw_value), F.lit("base64")),
        )
    if isinstance(data_type, VariantType):
        return F.when(raw_value.isNotNull(), F.try_parse_json(_to_json_text(raw_value)))
    text = F.when(_is_string(raw_value), _string_value(raw_value))
    if isinstance(data_type, TimestampType):
        # Interpret timestamps without an offset as UTC rather than in the session time zone.
        utc_timestamp = F.timestamp_micros(
            epoch_micros(text.try_cast("timestamp_ntz"), TimestampNTZType())
        )
        return F.when(
            text.rlike(_TIME_WITH_OFFSET_PATTERN), text.try_cast(data_type)
        ).otherwise(utc_timestamp)
    return text.try_cast(data_type)


def _build_container(raw_values: Column, data_type: DataType) -> Column:
    """Build a struct, array or map from raw values; return null if any non-null value fails to convert."""
    if isinstance(data_type, StructType):
        return _build_struct(raw_values, data_type)
    if isinstance(data_type, ArrayType):
        return _build_array(raw_values, data_type.elementType)

    def build_map(members: Column) -> Column:
        keys = F.transform(
            members["key"], lambda key: _string_value(key).try_cast(data_type.keyType)
        )
        if not isinstance(data_type.keyType, StringType):
            keys = F.when(
                F.size(F.array_distinct(F.array_compact(keys))) == F.size(members), keys
            )
        return F.map_from_arrays(
            keys, _build_array(members["value"], data_type.valueType)
        )

    return bind(_deduplicate_members(raw_values), build_map)


def _build_struct(raw_values: Column, data_type: StructType) -> Column:
    raw_fields = {name: raw_values[_TYPE_MARKER + name] for name in data_type.names}
    fields = [
        _convert(raw_fields[field.name], field.dataType).alias(field.name)
        for field in data_type
    ]

    def null_if_invalid(value: Column) -> Column:
        conversion_failed = any_of(
            raw_value.isNotNull() & value[name].isNull()
            for name, raw_value in raw_fields.items()
        )
        return F.when(raw_values.isNotNull() & ~conversion_failed, value)

    return bind(F.struct(*fields), null_if_invalid)


def _build_array(raw_values: Column, element_type: DataType) -> Column:
    def null_if_invalid(values: Column) -> Column:
        return F.when(
            F.size(F.array_compact(values)) == F.size(F.array_compact(raw_values)),
            values,
        )

    return bind(
        F.transform(raw_values, lambda raw_value: _convert(raw_value, element_type)),
        null_if_invalid,
    )


def _deduplicate_members(raw_values: Column) -> Column:
    """Return an object's entries, keeping only the last occurrence of each key."""

    def keep_last_per_key(members: Column) -> Column:
        keys = members["key"]
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        key_positions = F.sort_array(
            F.transform(
                keys, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
            )
        )
        last_occurrences = bind(
            key_positions,
            lambda entries: F.filter(
                entries,
                lambda entry, i: ~entry["key"].eqNullSafe(F.get(entries, i + 1)["key"]),
            ),
        )
        return F.when(
            has_duplicates,
            F.transform(F.sort_array(last_occurrences["at"]), lambda pos: members[pos]),
        ).otherwise(members)

    return bind(F.map_entries(raw_values), keep_last_per_key)


def _parse_integer(raw_value: Column) -> Column:
    number_text = _number_text(raw_value)
    return (
        F.when(
            _is_string(raw_value),
            F.when(
                raw_value.rlike(r"\A.-?[0-9]+\z"),
                _string_value(raw_value).try_cast("long"),
            ),
        )
        .when(~_is_number(raw_value), None)
        .when(
            raw_value.contains("e") | raw_value.contains("E"),
            bind(F.split(number_text, "[eE]"), _apply_exponent),
        )
        .otherwise(F.substring_index(number_text, ".", 1).try_cast("long"))
    )


def _apply_exponent(halves: Column) -> Column:
    """Return the integer part of ``mantissa * 10^exponent``, shifting the decimal point as text to avoid rounding."""
    mantissa = F.get(halves, 0)
    exponent = F.get(halves, 1).try_cast("double")
    significant_digits = F.ltrim(F.replace(mantissa, F.lit(".")), F.lit("-0"))
    scale = F.length(F.regexp_extract(mantissa, r"\.([0-9]*)", 1))
    integer_length = F.length(significant_digits) - scale + exponent
    integer_part = F.rpad(
        significant_digits,
        F.least(integer_length, F.lit(_MAX_LONG_DIGITS + 1)).try_cast("int"),
        "0",
    )
    sign = F.when(mantissa.startswith("-"), "-").otherwise("")
    return F.when((significant_digits == "") | (integer_length <= 0), 0).otherwise(
        F.concat(sign, integer_part).try_cast("long")
    )


def _scalar_text(raw_value: Column) -> Column:
    return F.when(_is_string(raw_value), _string_value(raw_value)).when(
        _is_number(raw_value), _number_text(raw_value)
    )


def _json_type(raw_value: Column) -> Column:
    return (
        F.when(raw_value.isNull(), "null")
        .when(_is_string(raw_value), "string")
        .when(_is_number(raw_value), "number")
        .when(_is_boolean(raw_value), "boolean")
        .when(raw_value.startswith("["), "array")
        .otherwise("object")
    )


def _to_json_text(raw_value: Column) -> Column:
    """Convert a raw value back to plain JSON without type markers."""
    quoted_text = F.regexp_extract(
        F.to_json(F.array(_string_value(raw_value))), r"(?s)\A\[(.*)\]\z", 1
    )
    return (
        F.when(raw_value.isNull(), "null")
        .when(_is_string(raw_value), quoted_text)
        .when(_is_number(raw_value), _number_text(raw_value))
        .otherwise(F.regexp_replace(raw_value, _MARKED_SCALAR_PATTERN, "$1$2$3"))
    )


def _is_string(raw_value: Column) -> Column:
    return raw_value.startswith(_TYPE_MARKER)


def _is_number(raw_value: Column) -> Column:
    return raw_value.endswith(_TYPE_MARKER) & ~_is_string(raw_value)


def _is_boolean(raw_value: Column) -> Column:
    return raw_value.isin("true", "false")


def _string_value(raw_value: Column) -> Column:
    return F.substr(raw_value, F.lit(len(_TYPE_MARKER) + 1))


def _number_text(raw_value: Column) -> Column:
    return F.substring_index(raw_value, _TYPE_MARKER, 1)
