import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringload.llm.frames import get_tokenizer_path
from ringload.llm.packing import OpenWindows, Piece, list_pieces, pack_documents
from ringload.llm.tokenizing import TextEncoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    rng = random.Random(1)
    encoder = TextEncoder(tokenizer.to_str())
    alphabet = [*"  \n\t\rab'sé1.  　\u0085\x1f\x0b日🙂", "<|endoftext|>"]
    for _ in range(3):
        texts = [
            *EDGE_CASE_TEXTS[1:],
            *("".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(1500)),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert (
            encoder.encode(pa.array([text.encode() for text in texts])).to_pylist()
            == expected
        )


def test_pack_uses_best_fit_and_evicts_fullest_window():
    pieces = [
        Piece(doc_id, 0, length, length, b"")
        for doc_id, length in enumerate([6, 7, 2, 5, 4, 10])
    ]
    windows = [
        ([piece.length for piece in window], is_leftover)
        for window, is_leftover in OpenWindows(10, 2).pack(pieces)
    ]
    assert windows == [([7, 2], False), ([6, 4], False), ([10], False), ([5], True)]


def test_packs_every_token_exactly_once_with_low_padding(spark):
    rng = random.Random(2)
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json")
    rows = make_edge_case_rows() + [
        (100 + n, generate_text(rng, int(300 ** rng.random()))) for n in range(1500)
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.update(
            (doc_id, len(token_ids), position, token_id)
            for position, token_id in enumerate(token_ids)
        )

    sequences_df = pack_documents(
        documents(spark, rows, ("ids", "pieces", "leftover")),
        tokenizer_path,
        capacity=256,
        open_windows=32,
    )

    actual = Counter()
    sequence_lengths = defaultdict(int)
    for piece in list_pieces(sequences_df).orderBy("sequence_id", "offset").collect():
        token_ids = np.frombuffer(piece.ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, piece.start + position, token_id)
            for position, token_id in enumerate(token_ids)
        )
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(token_ids),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert actual == expected
    sizes = sequences_df.select("sequence_id", "length", "padding").collect()
    assert {row.sequence_id: row.length for row in sizes} == sequence_lengths and len(
        sizes
    ) == len(sequence_lengths)
    assert all(
        row.length <= 256
        and row.padding == (256 - row.length) * (row.length.bit_count() > 1)
        for row in sizes
    )
    assert sum(row.padding for row in sizes) < 0.01 * expected.total()


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            documents(spark, []), get_tokenizer_path("byte_bpe_50k.json")
        ).count()
        == 0
    )


@given(st.lists(st.integers(1, 15), max_size=60), st.integers(1, 4))
def test_pack_matches_reference_best_fit(lengths, max_open_windows):
    # Windows are ordered from least to most recently used, which breaks ties.
    open_windows, closed_windows = [], []
    for length in lengths:
        candidates = [window for window in open_windows if sum(window) + length <= 16]
        if not candidates and len(open_windows) == max_open_windows:
            closed_windows.append(
                open_windows.pop(open_windows.index(max(open_windows, key=sum)))
            )
        window = [
            *(
                open_windows.pop(open_windows.index(max(candidates, key=sum)))
                if candidates
                else []
            ),
            length,
        ]
        (closed_windows if sum(window) == 16 else open_windows).append(window)
    packed = OpenWindows(16, max_open_windows).pack(
        Piece(0, 0, length, length, b"") for length in lengths
    )
    actual = [[piece.length for piece in pieces] for pieces, _ in packed]
    assert actual == closed_windows + sorted(open_windows, key=sum, reverse=True)


def test_word_is_cached_once_regardless_of_trailing_punctuation():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    encoder = TextEncoder(tokenizer.to_str())
    text = "a café café, café. café! 3×. it's. x?! end"
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text.encode()])).to_pylist() == [expected]
    assert [word.decode() for word in encoder._words.to_pylist() if b"caf" in word] == [
        " café"
    ]


@pytest.mark.parametrize("added", [[], ["afe", "x."]])
def test_one_and_two_byte_characters_match_full_text_tokenization(added):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.add_tokens(added)
    texts = [
        f"a cafe{char} {char}{char}s x{char}. {char}, x. z"
        for char in map(chr, range(0x800))
    ]
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        TextEncoder(tokenizer.to_str())
        .encode(pa.array([text.encode() for text in texts]))
        .to_pylist()
        == expected
    )
