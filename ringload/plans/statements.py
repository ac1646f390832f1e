"""CQL types and statements, derived from a Spark schema and a table spec."""

import re

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ringload.functions.keys import PARTITION_KEY_TYPES
from ringload.plans.spec import SchemaError, TableSpec

# Maps each supported Spark scalar type to its CQL type.
SCALAR_TYPES = {
    StringType: "text",
    BinaryType: "blob",
    BooleanType: "boolean",
    ByteType: "tinyint",
    ShortType: "smallint",
    IntegerType: "int",
    LongType: "bigint",
    FloatType: "float",
    DoubleType: "double",
    DecimalType: "decimal",
    DateType: "date",
    TimestampType: "timestamp",
    TimestampNTZType: "timestamp",
}

# CQL keywords that must be double-quoted when used as identifiers.
RESERVED_WORDS = frozenset("""
    add allow alter and apply asc authorize batch begin by columnfamily create default delete desc
    describe drop entries execute from full grant if in index infinity insert into is keyspace limit
    materialized modify nan norecursive not null of on or order primary rename replace revoke schema
    select set table to token truncate unlogged unset update use using view where with
    """.split())

_UNQUOTED_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


def cql_type(data_type: DataType) -> str:
    """Return the CQL type for a Spark type. Structs are unsupported; encode them as JSON first."""
    if isinstance(data_type, ArrayType):
        # Existing table definitions use uppercase LIST for nested lists; match it so that the DDL compares equal.
        keyword = "LIST" if isinstance(data_type.elementType, ArrayType) else "list"
        return f"{keyword}<{_element_type(data_type.elementType, keyword)}>"
    if isinstance(data_type, MapType):
        return f"map<{_element_type(data_type.keyType)},{_element_type(data_type.valueType)}>"
    if type(data_type) not in SCALAR_TYPES:
        raise SchemaError(f"the store has no type for {data_type.simpleString()}")
    return SCALAR_TYPES[type(data_type)]


def check_schema(schema: StructType, spec: TableSpec) -> None:
    """Raise :class:`SchemaError` if the schema is incompatible with the table spec."""
    if len(set(schema.names)) < len(schema.names):
        raise SchemaError(
            f"{spec.qualified_name} would have two columns of the same name"
        )
    spec.require_columns(schema.names)
    for field in schema:
        try:
            cql_type(field.dataType)
        except SchemaError as error:
            raise SchemaError(f"column {field.name}: {error}") from None
    for key_cols, allowed_types in (
        (spec.partition_key, PARTITION_KEY_TYPES),
        (spec.clustering, tuple(SCALAR_TYPES)),
    ):
        for field in (schema[name] for name in key_cols):
            if not isinstance(field.dataType, allowed_types):
                raise SchemaError(
                    f"column {field.name}: {field.dataType.simpleString()} cannot be this key"
                )


def create_statement(schema: StructType, spec: TableSpec) -> str:
    """Build the ``CREATE TABLE IF NOT EXISTS`` statement, with all columns in schema order."""
    check_schema(schema, spec)
    column_defs = [
        f"{_quote_identifier(field.name)} {cql_type(field.dataType)}"
        for field in schema
    ]
    partition_key = _quote_identifiers(spec.partition_key)
    key_parts = [
        f"({partition_key})" if len(spec.partition_key) > 1 else partition_key,
        *map(_quote_identifier, spec.clustering),
    ]
    retention = {
        "default_time_to_live": spec.ttl_seconds,
        "gc_grace_seconds": spec.gc_grace_seconds,
    }
    options = " AND ".join(
        f"{option} = {seconds}"
        for option, seconds in retention.items()
        if seconds is not None and seconds >= 0
    )
    statement = f"CREATE TABLE if not exists {_table(spec)} ({', '.join(column_defs)}, PRIMARY KEY ({','.join(key_parts)}))"
    return f"{statement} WITH {options}" if options else statement


def insert_statement(schema: StructType, spec: TableSpec) -> str:
    """Build a single-row ``INSERT`` statement with positional bind markers."""
    return f"insert into {_table(spec)} ({_quote_identifiers(schema.names)}) values ({','.join('?' * len(schema))})"


def _element_type(data_type: DataType, list_keyword: str = "list") -> str:
    """Return the CQL type of a collection element. Nested collections must be frozen."""
    if isinstance(data_type, ArrayType):
        return f"frozen<{list_keyword}<{_element_type(data_type.elementType, list_keyword)}>>"
    return (
        f"frozen<{cql_type(data_type)}>"
        if isinstance(data_type, MapType)
        else cql_type(data_type)
    )


def _quote_identifier(name: str) -> str:
    if _UNQUOTED_IDENTIFIER_PATTERN.fullmatch(name) and name not in RESERVED_WORDS:
        return name
    return '"' + name.replace('"', '""') + '"'


def _quote_identifiers(names: list[str] | tuple[str, ...]) -> str:
    return ",".join(map(_quote_identifier, names))


def _table(spec: TableSpec) -> str:
    return f"{_quote_identifier(spec.keyspace)}.{_quote_identifier(spec.name)}"
