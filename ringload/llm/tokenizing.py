"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each distinct word within a task."""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from ringload.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
)

_ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Whitespace, then one- or two-byte non-whitespace characters. These words keep their boundaries when concatenated.
_CONCATENABLE_WORD_PATTERN = r"^[ \t\n\r]+([!-~]|[\xc3-\xdf][\x80-\xbf])+$"
# A space, then Latin or Cyrillic letters. The pre-tokenizer regex would not split these words.
_SINGLE_PRETOKEN_PATTERN = (
    r"^ ([A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc7\xd0\xd1][\x80-\xbf])+$"
)
# A byte-level vocabulary maps printable bytes to themselves and all other bytes to code points starting at 256.
_PRINTABLE = np.isin(np.arange(256), np.r_[33:127, 161:173, 174:256])
_BYTE_TO_UNICODE = np.where(
    _PRINTABLE, np.arange(256), 255 + np.cumsum(~_PRINTABLE)
).astype("<u2")
_BYTE_LEVEL_SPACE = chr(_BYTE_TO_UNICODE[ord(" ")])
# One- and two-byte characters that are classified as letters in both old and new Unicode versions.
_LETTERS = np.array(
    [
        chr(n).isalpha() and unicodedata.ucd_3_2_0.category(chr(n))[0] == "L"
        for n in range(0x800)
    ]
)
_PUNCTUATION_MARKS = ".,;:!?"
_WORD_CACHE_SIZE = 1_000_000
_WORD_BATCH_SIZE = 2_000


class TextEncoder:
    """Caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A plain byte-level tokenizer never merges across the start of a whitespace run, or between a letter and the
    punctuation that follows it. For these tokenizers, texts are split into words at those boundaries, and previously
    seen words are served from a bounded cache. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _merges_only_within_words(json.loads(definition))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = np.isin(
            np.arange(256),
            [
                ord(char)
                for char in _PUNCTUATION_MARKS
                if char not in "".join(added_tokens)
            ],
        )
        self._has_added_words = any(map(str.isalpha, added_tokens))
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = CharDelimiterSplit(" ")
        self._token_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, token_id in (
            self._tokenizer.get_vocab().items() if self._by_word else ()
        ):
            self._token_bytes[token_id] = len(token)
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each UTF-8 text. Texts must not be null."""
        if not self._by_word:
            return self._encode_each(texts)
        data, text_offsets = from_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        starts = _find_word_starts(data)
        is_boundary[starts] = is_boundary[
            _find_trailing_punctuation(data, starts, self._marks)
        ] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._lookup(words.dictionary).take(words.indices)
        lengths = np.diff(
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        )
        return to_list_array(ids.flatten(), lengths)

    def _lookup(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding any cache misses.

        Frequent words tend to appear early, so a full cache never evicts entries.
        """
        # Arrow rehashes the value set on every call, so use the smaller side as the value set.
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[word_indices] = np.arange(len(word_indices))
        cache_indices = cache_indices[:-1]
        is_miss = cache_indices < 0
        new_words, new_ids = self._encode_words(words.filter(is_miss))
        all_words = pa.concat_arrays([self._words, new_words])
        all_ids = pa.concat_arrays([self._ids, new_ids])
        cache_indices[is_miss] = pc.index_in(
            words.filter(is_miss), value_set=new_words
        ).to_numpy() + len(self._words)
        if len(all_words) <= _WORD_CACHE_SIZE:
            self._words, self._ids = all_words, all_ids
        return all_ids.take(cache_indices)

    def _encode_words(
        self, words: pa.BinaryArray
    ) -> tuple[pa.BinaryArray, pa.ListArray]:
        """Return the words, reordered, and their token ids. Words that can be concatenated are encoded in batches."""
        reordered, ids = [], []
        for pattern in (
            (_CONCATENABLE_WORD_PATTERN,)
            if self._has_added_words
            else (_SINGLE_PRETOKEN_PATTERN, _CONCATENABLE_WORD_PATTERN)
        ):
            is_match = pc.match_substring_regex(words, pattern)
            matched = words.filter(is_match)
            words = words.filter(pc.invert(is_match))
            reordered.append(matched)
            for start in range(0, len(matched), _WORD_BATCH_SIZE):
                ids.append(
                    self._encode_chain(
                        matched.slice(start, _WORD_BATCH_SIZE),
                        unsplit=pattern == _SINGLE_PRETOKEN_PATTERN,
                    )
                )
        return pa.concat_arrays([*reordered, words]), pa.concat_arrays(
            [*ids, self._encode_each(words)]
        )

    def _encode_chain(self, words: pa.BinaryArray, unsplit: bool) -> pa.ListArray:
        """Encode concatenated words in one tokenizer call and return the token ids of each word.

        With ``unsplit``, each word is already a single pre-token, so the pre-tokenizer regex is skipped.
        """
        data, offsets = from_binary_array(words)
        if unsplit:
            byte_level_text = _BYTE_TO_UNICODE[data].tobytes().decode("utf-16-le")
            tokenizer = self._merger
            text = byte_level_text.replace(_BYTE_LEVEL_SPACE, " " + _BYTE_LEVEL_SPACE)
        else:
            tokenizer = self._tokenizer
            text = data.tobytes().decode()
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
            ),
        )

    def _encode_each(self, texts: pa.BinaryArray) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = (
            encode(text.decode(errors="replace"), add_special_tokens=False).ids
            for text in texts.to_pylist()
        )
        return pa.array(ids, pa.list_(pa.uint32()))


def _merges_only_within_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(
            _is_single_word_token(token) for token in definition.get("added_tokens", [])
        )
    )


def _is_single_word_token(token: dict) -> bool:
    content = token["content"]
    return (
        content.isascii()
        and content.split() == [content]
        and not (token["lstrip"] or token["rstrip"])
    )


def _find_trailing_punctuation(
    data: np.ndarray, word_ends: np.ndarray, is_punctuation: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of word-final punctuation marks that directly follow a letter."""
    offsets = word_ends[is_punctuation[data[word_ends - 1]] & (word_ends > 2)] - 1
    last = data[offsets - 1].astype(np.int64)
    lead = data[offsets - 2].astype(np.int64)
    code_points = np.where(
        last < 0x80,
        last,
        np.where(lead >> 5 == 0b110, (lead & 0x1F) << 6 | last & 0x3F, 0),
    )
    return offsets[_LETTERS[code_points]]


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where ASCII whitespace follows a character that is known not to be whitespace."""
    is_space = _ASCII_SPACE[data]
    starts = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    # In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    two_byte_lead = data[np.maximum(starts - 2, 0)]
    three_byte_lead = data[np.maximum(starts - 3, 0)]
    return starts[
        (two_byte_lead != 0xC2) & ((three_byte_lead < 0xE1) | (three_byte_lead > 0xE3))
    ]
