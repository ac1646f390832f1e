"""Scalar, pure-Python reference implementations of the library's hashes and decoders."""

import json
import re
from datetime import datetime
from decimal import Decimal

UINT64_MASK = 2**64 - 1


def token(key: bytes) -> int:
    """Return the Cassandra token for a partition key: MurmurHash3 x64-128 with sign-extended tail bytes."""
    c1, c2 = 0x87C37B91114253D5, 0x4CF5AD432745937F

    def rotl64(word, bits):
        word &= UINT64_MASK
        return (word << bits | word >> (64 - bits)) & UINT64_MASK

    def fmix64(word):
        word &= UINT64_MASK
        word = (word ^ word >> 33) * 0xFF51AFD7ED558CCD & UINT64_MASK
        word = (word ^ word >> 33) * 0xC4CEB9FE1A85EC53 & UINT64_MASK
        return word ^ word >> 33

    h1 = h2 = 0
    tail_start = len(key) // 16 * 16
    for start in range(0, tail_start, 16):
        k1, k2 = (
            int.from_bytes(key[offset : offset + 8], "little")
            for offset in (start, start + 8)
        )
        h1 = (
            (rotl64(h1 ^ rotl64(k1 * c1, 31) * c2, 27) + h2) * 5 + 0x52DCE729
        ) & UINT64_MASK
        h2 = (
            (rotl64(h2 ^ rotl64(k2 * c2, 33) * c1, 31) + h1) * 5 + 0x38495AB5
        ) & UINT64_MASK
    tail = [0, 0]
    for i, byte in enumerate(key[tail_start:]):
        tail[i // 8] ^= (byte - 256 if byte > 127 else byte) << 8 * (i % 8)
    h1 ^= rotl64(tail[0] * c1, 31) * c2 ^ len(key)
    h2 ^= rotl64(tail[1] * c2, 33) * c1 ^ len(key)
    signed = (fmix64(h1 + h2) + fmix64(h1 + 2 * h2) + 2**63) % 2**64 - 2**63
    return 2**63 - 1 if signed == -(2**63) else signed


def long_token(number: int) -> int:
    return token(number.to_bytes(8, "big", signed=True))


class RawJsonNumber(str):
    """A JSON number preserved as its original text."""


class MalformedValueError(ValueError):
    pass


def parse_json_object(text: str | None) -> dict | None:
    """Parse a single strict JSON object, returning None for any other input."""

    def reject_constant(_):
        raise MalformedValueError

    try:
        value = json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def decode(text: str | None, schema: dict) -> dict | None:
    """Decode JSON to typed fields, or None if malformed. Types are ``str``, an int bit width, ``[type]`` or a dict."""
    parsed = parse_json_object(text)
    try:
        return None if parsed is None else _coerce_value(parsed, schema)
    except MalformedValueError:
        return None


def _coerce_value(value, data_type):
    if value is None:
        return None
    if isinstance(data_type, dict) and isinstance(value, dict):
        return {
            name: _coerce_value(value.get(name), field_type)
            for name, field_type in data_type.items()
        }
    if isinstance(data_type, list) and isinstance(value, list):
        return [_coerce_value(element, data_type[0]) for element in value]
    if data_type is str and isinstance(value, (str, bool)):
        return json.dumps(value) if isinstance(value, bool) else str(value)
    if isinstance(data_type, int) and isinstance(value, str):
        if isinstance(value, RawJsonNumber) or re.fullmatch(r"-?[0-9]+", value):
            # Decimal rejects very large exponents, so check the magnitude as a float first.
            magnitude = abs(float(value))
            number = (
                0
                if magnitude < 0.5
                else int(Decimal(value)) if magnitude < 2**65 else 2**65
            )
            if -(2 ** (data_type - 1)) <= number < 2 ** (data_type - 1):
                return number
    raise MalformedValueError


def json_type(value) -> str:
    names = {
        type(None): "null",
        bool: "boolean",
        RawJsonNumber: "number",
        str: "string",
        list: "array",
        dict: "object",
    }
    return names[type(value)]


def text_of(data: bytes) -> str | None:
    """Decode bytes using their byte-order mark (UTF-8 if absent), returning None if they are invalid."""
    encoding_by_bom = {
        b"\xef\xbb\xbf": "utf-8",
        b"\xff\xfe": "utf-16-le",
        b"\xfe\xff": "utf-16-be",
        b"": "utf-8",
    }
    bom = next(bom for bom in encoding_by_bom if data.startswith(bom))
    try:
        return data[len(bom) :].decode(encoding_by_bom[bom])
    except UnicodeDecodeError:
        return None


def truncate_to_millis(timestamp: datetime | None) -> datetime | None:
    return timestamp and timestamp.replace(
        microsecond=timestamp.microsecond // 1000 * 1000
    )
