"""Detect character encodings and losslessly decode binary columns to strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARKS = {
    "UTF-8": b"\xef\xbb\xbf",
    "UTF-16LE": b"\xff\xfe",
    "UTF-16BE": b"\xfe\xff",
}
# Match hex-encoded valid UTF-16 in each byte order: single code units or surrogate pairs.
_VALID_UTF16_PATTERNS = {
    "UTF-16LE": r"\A(?:..(?!D[89A-F])..|..D[89AB]..D[C-F])*+\z",
    "UTF-16BE": r"\A(?:(?!D[89A-F])....|D[89AB]..D[C-F]..)*+\z",
}
# BOM and hex pattern for valid UTF-32 in each byte order: code points up to U+10FFFF, excluding surrogates.
_UTF32_BOMS_AND_PATTERNS = {
    "UTF-32LE": (
        b"\xff\xfe\0\0",
        r"\A(?:(?:..(?!D[89A-F])..00|....0[1-9A-F]|....10)00)*+\z",
    ),
    "UTF-32BE": (b"\0\0\xfe\xff", r"\A(?:00(?:00(?!D[89A-F])|0[1-9A-F]|10)....)*+\z"),
}
# Hex prefixes of JSON without a BOM. The first character is ASCII, so its zero padding identifies the encoding.
_ZERO_BYTE_PATTERNS = {
    "UTF-32BE": "000000__",
    "UTF-32LE": "__000000",
    "UTF-16BE": "00__%",
    "UTF-16LE": "__00%",
}
# Longest first, because the UTF-16LE BOM is a prefix of the UTF-32LE BOM.
_ALL_BYTE_ORDER_MARKS = {
    **{charset: bom for charset, (bom, _) in _UTF32_BOMS_AND_PATTERNS.items()},
    **_BYTE_ORDER_MARKS,
}

# Pass as the charset to auto-detect each value's encoding with :func:`detect_encoding`.
DETECT = "detect"


def detect_bom_encoding(data: Column) -> Column:
    """Return the encoding indicated by the longest matching byte-order mark (BOM), or null if there is none."""
    return F.coalesce(
        *(
            F.when(F.startswith(data, F.lit(bom)), charset)
            for charset, bom in _ALL_BYTE_ORDER_MARKS.items()
        )
    )


def detect_encoding(data: Column) -> Column:
    """Detect whether JSON bytes are UTF-8, UTF-16LE/BE or UTF-32LE/BE; return null for null input.

    A BOM takes precedence. Otherwise the encoding is inferred from the zeros in the first four bytes (RFC 4627,
    section 3), defaulting to UTF-8.
    """
    prefix_hex = F.hex(F.substring(data, 1, 4))
    zero_byte_matches = (
        F.when(prefix_hex.like(pattern), charset)
        for charset, pattern in _ZERO_BYTE_PATTERNS.items()
    )
    return F.coalesce(
        detect_bom_encoding(data), *zero_byte_matches, F.when(data.isNotNull(), "UTF-8")
    )


def decode_text(data: Column, charset: str = "UTF-8") -> Column:
    """Decode bytes to a string. Invalid input yields null, never a replacement character.

    A BOM selects UTF-8, UTF-16LE or UTF-16BE and is stripped. Without a BOM, ``charset`` selects
    one of the three. If ``charset`` is UTF-32LE or UTF-32BE, it is used for all values. With
    ``"detect"``, each value may use any of the five encodings (see :func:`detect_encoding`).
    """
    if charset == DETECT:
        detected_encoding = detect_encoding(data)
        has_bom = detect_bom_encoding(data).isNotNull()
        text_by_encoding = {
            encoding: decode_text(data, encoding)
            for encoding in _UTF32_BOMS_AND_PATTERNS
        }
        for encoding, bom in _BYTE_ORDER_MARKS.items():
            text_by_encoding[encoding] = _decode_utf16(
                F.substr(data, F.when(has_bom, len(bom) + 1).otherwise(1)), encoding
            )
        return F.coalesce(
            *(
                F.when(detected_encoding == encoding, text)
                for encoding, text in text_by_encoding.items()
            )
        )
    if charset in _UTF32_BOMS_AND_PATTERNS:
        bom, valid_pattern = _UTF32_BOMS_AND_PATTERNS[charset]
        has_bom = F.when(F.startswith(data, F.lit(bom)), data).otherwise(
            F.concat(F.lit(bom), data)
        )
        return F.when(F.hex(data).rlike(valid_pattern), F.decode(has_bom, "UTF-32"))
    if charset not in _BYTE_ORDER_MARKS:
        raise ValueError(
            f"the charset must be one of {[*_ALL_BYTE_ORDER_MARKS, DETECT]}, not {charset!r}"
        )
    text = _decode_utf16(data, charset)
    for bom_charset, bom in _BYTE_ORDER_MARKS.items():
        payload = F.substr(data, F.lit(len(bom) + 1))
        text = F.when(
            F.startswith(data, F.lit(bom)), _decode_utf16(payload, bom_charset)
        ).otherwise(text)
    return text


def _decode_utf16(data: Column, charset: str) -> Column:
    if charset == "UTF-8":
        return F.try_validate_utf8(data.cast("string"))
    # Validate first, because Spark's decode fails the whole job on invalid bytes.
    return F.when(
        F.hex(data).rlike(_VALID_UTF16_PATTERNS[charset]), F.decode(data, charset)
    )
