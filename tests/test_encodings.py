"""Tests for encoding detection on JSON bytes. All documents are synthetic, and many are deliberately corrupted."""

import codecs
import random

from pyspark.sql import functions as F

from ringload.functions.json_decoding import decode_json_bytes
from ringload.jobs.documents.feeds import recover_sessions
from ringload.operators.documents import decode_documents
from ringload.sources.local import create_local_dataframe
from tests import plain
from tests.support import collect_sorted_tuples

BYTE_ORDER_MARKS = {
    "UTF-32BE": codecs.BOM_UTF32_BE,
    "UTF-32LE": codecs.BOM_UTF32_LE,
    "UTF-8": codecs.BOM_UTF8,
    "UTF-16BE": codecs.BOM_UTF16_BE,
    "UTF-16LE": codecs.BOM_UTF16_LE,
}


def reference_recover_text(data):
    """Return (encoding, has BOM, decoded text, is JSON object), computed in plain Python."""
    if data is None:
        return None, False, None, False
    bom_matches = [
        encoding for encoding, bom in BYTE_ORDER_MARKS.items() if data.startswith(bom)
    ]
    null_byte_matches = {
        "UTF-32BE": len(data) >= 4 and not any(data[:3]),
        "UTF-32LE": len(data) >= 4 and not any(data[1:4]),
        "UTF-16BE": len(data) >= 2 and not data[0],
        "UTF-16LE": len(data) >= 2 and not data[1],
    }
    encoding = [
        *bom_matches,
        *(encoding for encoding, matched in null_byte_matches.items() if matched),
        "UTF-8",
    ][0]
    try:
        text = data[len(BYTE_ORDER_MARKS[encoding]) if bom_matches else 0 :].decode(
            encoding
        )
    except UnicodeDecodeError:
        text = None
    return encoding, bool(bom_matches), text, plain.decode(text, {}) is not None


def test_detection_matches_reference_and_quarantines_undecodable_bytes(spark, tmp_path):
    rng = random.Random(0)
    texts = ['{"a": "é😀￾"}', " {}\n", "[1]", "7", "", "{} {}", "﻿{}", "日本", "{}\0"]
    blobs = [
        bom + text.encode(encoding)
        for text in texts
        for encoding in BYTE_ORDER_MARKS
        for bom in (b"", BYTE_ORDER_MARKS[encoding])
    ]
    blobs += [blob[:-1] for blob in blobs] + [
        "{\ud800}".encode(encoding, "surrogatepass") for encoding in BYTE_ORDER_MARKS
    ]
    blobs += [
        None,
        *(
            bytes(rng.choices(b"\0\0\0{\x11\xd8\xdc\xfe\xff", k=size % 9))
            for size in range(2000)
        ),
    ]
    recovered_df = recover_sessions(
        create_local_dataframe(
            spark, enumerate(blobs), "blob_id long, doc_bytes binary"
        ),
        str(tmp_path),
    )
    assert collect_sorted_tuples(recovered_df) == [
        (blob_id, *reference_recover_text(blob)) for blob_id, blob in enumerate(blobs)
    ]

    quarantine_df = spark.read.parquet(
        str(next(tmp_path.rglob("outcome=bad_encoding")))
    ).select("blob_id", "doc_bytes")
    assert collect_sorted_tuples(quarantine_df) == [
        (n, blob)
        for n, blob in enumerate(blobs)
        if blob and reference_recover_text(blob)[2] is None
    ]


def test_typed_decoding_detects_encoding_only_when_requested(spark):
    df = create_local_dataframe(
        spark,
        [(encoding, '{"n": 1}'.encode(encoding)) for encoding in BYTE_ORDER_MARKS],
        "name string, data binary",
    )
    decoded_df = df.select(
        "name",
        *(
            decode_json_bytes(F.col("data"), "n int", charset=c)
            for c in ("UTF-8", "detect")
        )
    )
    assert collect_sorted_tuples(decoded_df) == sorted(
        (encoding, {"n": 1} if encoding == "UTF-8" else None, {"n": 1})
        for encoding in BYTE_ORDER_MARKS
    )
    assert (
        collect_sorted_tuples(
            decode_documents(df, "data", "n int", charset="detect").select(
                "outcome", "n"
            )
        )
        == [("ok", 1)] * 5
    )
