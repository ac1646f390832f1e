"""Serialize values of any type to JSON strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ringload.functions.columns import bind

# Preserve null fields, since they are part of the value. Write timestamps in UTC with microsecond precision.
_TO_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_container(value: Column, pretty: bool = False) -> Column:
    """Serialize a struct, map or array to JSON; return null for null input.

    Member order is preserved. With ``pretty``, each object member is written on its own line, indented
    by two spaces per level, and arrays stay on one line.
    """
    return F.to_json(value, {**_TO_JSON_OPTIONS, "pretty": str(pretty).lower()})


def encode_json(value: Column, pretty: bool = False) -> Column:
    """Like :func:`encode_container`, but also supports scalars."""
    # to_json rejects scalars, so wrap the value in a single-element array and strip the brackets afterward.
    bracket_length = len("[ " if pretty else "[")
    array_json = encode_container(F.array(value), pretty)
    text = bind(
        array_json,
        lambda wrapped: F.substr(
            wrapped, F.lit(1 + bracket_length), F.length(wrapped) - 2 * bracket_length
        ),
    )
    return F.when(value.isNotNull(), text)
