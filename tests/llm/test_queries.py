"""Test the queries on a generated corpus against Python reference implementations."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ringload.llm import queries
from ringload.llm.bpe import Vocabulary
from ringload.llm.frames import get_tokenizer_path
from tests.llm.samples import get_physical_plan, uses_python_udf
from tests.llm.test_bpe import make_tiktoken_encoding
from tests.llm.test_licenses import reference_phrase_matches, reference_tokenize
from tests.llm.test_simhash import reference_simhash
from tests.support import get_data_dir, input_rows


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    return {row["doc_id"]: row["text"] for row in input_rows(folder, "documents")}


def pack_little_endian(token_ids):
    return np.array(token_ids, "<u4").tobytes()


def test_fingerprints_are_unsigned_hex_and_duplicates_share_a_group(
    spark, folder, texts
):
    rows_by_id = {
        row.doc_id: row
        for row in queries.group_near_duplicates(spark, folder).collect()
    }
    assert rows_by_id.keys() == texts.keys()
    for doc_id in list(texts)[::10]:
        assert (
            rows_by_id[doc_id].fingerprint == f"{reference_simhash(texts[doc_id]):016x}"
        )
    groups = {(text, rows_by_id[doc_id].component_id) for doc_id, text in texts.items()}
    assert len(groups) == len(set(texts.values())) < len(texts)


def test_packed_chunk_checksums_match_token_ids(spark, folder, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    chunks = queries.pack_corpus(spark, folder).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            pack_little_endian(token_ids[chunk.doc_id][chunk.start :][: chunk.length])
        )
        assert (
            chunk.doc_tokens == len(token_ids[chunk.doc_id])
            and chunk.offset + chunk.length <= 1024
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) * 1024 < 1.01 * total_tokens


def test_license_labels_include_phrase_match_labels(spark, folder, texts):
    actual = queries.label_licenses(spark, folder).collect()
    assert len(actual) == len(texts) and any("gpl" in row.labels for row in actual)
    for row in actual:
        matches = dict(reference_phrase_matches(texts[row.doc_id]))
        span = (min(matches, default=None), max(matches, default=None))
        labels = ",".join(sorted({*matches.values()}))
        assert row[1:6] == (
            len(reference_tokenize(texts[row.doc_id])),
            len(matches),
            *span,
            labels,
        )
        assert {*matches.values()} <= {*row.labels.split(",")} and (
            row.score > 0
        ) == bool(row.labels)


def test_multi_segment_conversations_are_hashed_without_python_udfs(spark):
    # Synthetic data: two long conversations, one with a null ID, and one short conversation.
    rows = [
        (conv_id, turn, ("user", "assistant")[turn % 2], f"é <|im_end|> {turn}")
        for conv_id, num_turns in ((None, 200), (1, 300), (2, 3))
        for turn in reversed(range(num_turns))
    ]
    turns_df = spark.createDataFrame(
        [*rows, (1, None, None, None)],
        "conv_id long, turn long, role string, text string",
    )
    audit_df = queries.audit_transcripts(turns_df)
    assert not uses_python_udf(audit_df) and "Broadcast" not in get_physical_plan(
        audit_df
    )
    for row in audit_df.collect():
        turns = [("", "")] * (row.conv_id == 1) + [
            turn[2:] for turn in reversed(rows) if turn[0] == row.conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        assert (row.n_turns, row.loss_chars, row.turns_sha256, row.loss_sha256) == (
            len(turns),
            len(loss_text),
            *digests,
        )
    assert audit_df.count() == 3


def test_round_trip_digests_match_tiktoken(spark, folder, texts):
    reference = make_tiktoken_encoding(
        Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )
    expected = []
    for doc_id, text in texts.items():
        token_ids = reference.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_little_endian(token_ids), text.encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert sorted(
        map(tuple, queries.round_trip_tokens(spark, folder).collect())
    ) == sorted(expected)


def test_high_quality_documents_score_lower_than_low_quality(spark, folder):
    scores_df = queries.score_against_quality(spark, folder).join(
        spark.read.parquet(f"{folder}/labels.parquet"), "doc_id"
    )
    mean_scores = dict(scores_df.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]
