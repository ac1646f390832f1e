import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from ringload.llm.bpe import Vocabulary, decode_documents, encode_documents, encode_word
from ringload.llm.exchange import pack, encode_skewed_ints, decode_skewed_ints, unpack
from ringload.llm.frames import Workspace, get_tokenizer_path
from ringload.sources.scratch import get_scratch_dir
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def make_tiktoken_encoding(vocabulary, pattern=None):
    ranks = dict(vocabulary.ranks)
    return tiktoken.Encoding(
        "test",
        pat_str=pattern or vocabulary.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def test_encode_word_matches_tiktoken(vocabulary):
    rng = random.Random(1)
    reference = make_tiktoken_encoding(vocabulary, "(?s).+")
    for _ in range(3000):
        word = "".join(
            rng.choices(
                rng.choice(["ab", "thering", "=-. ", "é日0"]), k=rng.randrange(1, 40)
            )
        )
        assert encode_word(
            word.encode(), vocabulary.ranks
        ) == reference.encode_ordinary(word)


@pytest.mark.parametrize("hot_words", [0, 50, 10**5])
def test_encode_documents_matches_tiktoken_and_round_trips(
    spark, many_tasks, vocabulary, hot_words
):
    rng = random.Random(2)
    reference = make_tiktoken_encoding(vocabulary)
    alphabet = "  \n\t\rab'sSé1²Ⅷ.  　\u0085\x1f\x1c\x0b​́日🙂"
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, n) + "".join(rng.choices(alphabet, k=60)))
        for n in range(200)
    ]

    encoded_df = encode_documents(
        documents(spark, rows, ("ids", "block", "words")), vocabulary, hot_words, 4000
    )
    actual = decode_documents(encoded_df, vocabulary).collect()

    expected = [
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in actual
    ) == Counter(expected)


def test_invalid_utf8_becomes_replacement_character(spark, vocabulary):
    # Deliberately corrupted input: the byte 0xFF never occurs in valid UTF-8.
    df = spark.range(1).select(
        F.col("id").alias("doc_id"), F.lit(b"a \xff b").cast("string").alias("text")
    )
    assert (
        decode_documents(encode_documents(df, vocabulary), vocabulary).first().decoded
        == "a \ufffd b".encode()
    )


def test_decode_handles_null_arrays_and_unknown_token_ids(spark, vocabulary):
    a_id = vocabulary.ranks[b"a"]
    encoded_df = spark.createDataFrame(
        [(1, None), (2, []), (3, [a_id, None, -1, 10**6, a_id])],
        "doc_id long, ids array<int>",
    )
    decoded = [
        row.decoded
        for row in decode_documents(encoded_df.coalesce(1), vocabulary)
        .orderBy("doc_id")
        .collect()
    ]
    assert decoded == [None, b"", "a���a".encode()]


def test_joins_words_to_token_ids_without_shuffling_positions(
    spark, vocabulary, monkeypatch
):
    plans = []
    counts = []
    original_save = Workspace.save

    def spy_save(workspace, df):
        plans.append(get_physical_plan(df))
        counts.append((saved_df := original_save(workspace, df)).count())
        return saved_df

    monkeypatch.setattr(Workspace, "save", spy_save)
    initial_scratch_paths = set(map(str, get_scratch_dir(spark).children()))
    with Workspace(spark) as workspace, workspace.owning():
        encoded_df = encode_documents(
            documents(spark, [(n, "to be or not to be") for n in range(9)]),
            vocabulary,
            2,
            1,
        )
        plan = get_physical_plan(encoded_df)
    # Five distinct words are encoded. Two are broadcast, and the other three are joined to each of the nine blocks.
    assert (
        counts == [5, 2, 3 * 9]
        and "HashAggregate(keys=[word" in plans[0]
        and "SortMergeJoin [word" in plans[2]
    )
    assert "Bucketed: true" in plan and "hashpartitioning(block" not in plan
    assert set(map(str, get_scratch_dir(spark).children())) == initial_scratch_paths


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert (
        decode_documents(
            encode_documents(documents(spark, []), vocabulary), vocabulary
        ).count()
        == 0
    )
    encoded_df = encode_documents(documents(spark, [(1, None)]), vocabulary)
    assert [
        tuple(row) for row in decode_documents(encoded_df, vocabulary).collect()
    ] == [(1, [], b"")]


def test_pack_unpack_round_trip():
    skewed_ints = (3_000_000 ** np.random.default_rng(3).random(5000)).astype(
        np.int32
    ) - 1
    arrays = [
        np.array([], np.int64),
        np.array([-(2**63), 2**63 - 1]),
        np.array([2**32 - 1]),
        *encode_skewed_ints(skewed_ints),
    ]
    unpacked = unpack(pack(*arrays))
    assert [array.tolist() for array in unpacked] == [
        array.tolist() for array in arrays
    ]
    assert decode_skewed_ints(*unpacked[3:]).tolist() == skewed_ints.tolist()
