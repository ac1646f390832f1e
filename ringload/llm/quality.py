"""Quality filters based on within-document repetition, measured with a word-level suffix array."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm.arrays import to_list_array, lengths_to_offsets, iter_text_blocks
from ringload.llm.frames import text_or_empty
from ringload.llm.suffixes import maximal_repeats, merge_repeat_spans

TOO_SHORT = "too_short"
REPEATED_WORDS = "repeated_words"
REPEATED_CHARS = "repeated_chars"
LONG_REPEAT = "long_repeat"

# Suffix arrays are built over blocks of texts of about this size, so that sorting stays in the CPU cache.
_BLOCK_BYTES = 2**19
_REPETITION_SCHEMA = """
    n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,
    repeats array<struct<start: long, length: long, occurrences: long>>, covered array<struct<start: long, end: long>>
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must satisfy. All limits are inclusive.

    Attributes:
        min_words: minimum word count (rule ``too_short``).
        repeat_words: minimum length, in words, for a sequence to count as a repeat.
        max_word_percent: maximum percentage of words covered by repeats (``repeated_words``).
        max_char_percent: maximum percentage of word characters covered by repeats (``repeated_chars``).
        max_repeat_length: maximum length of a single repeat, in words (``long_repeat``).
    """

    min_words: int = 10
    repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_length: int = 100

    def __post_init__(self) -> None:
        if self.repeat_words < 1:
            raise ValueError("a repeat has at least one word")


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    text_col: str = "text",
    output_col: str = "quality",
) -> DataFrame:
    """Add or replace ``output_col`` with a struct of quality metrics, preserving all rows. Requires no shuffle.

    Words are split on ASCII whitespace and compared exactly. A repeat is a word sequence that occurs at least twice
    in the same text, counting overlaps and the first occurrence. The struct contains:

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points;
    - ``repeats``: the ``start`` (zero-based word index), ``length`` and ``occurrences`` of each repeat that is not
      contained in a longer one, and ``longest_repeat``;
    - ``covered``: the union of the repeats as spans with an exclusive ``end``, and its size as ``n_repeat_words``
      and ``repeat_chars``;
    - ``n_symbols`` (markup characters) and ``n_dup_lines`` (non-blank lines that duplicate an earlier line);
    - ``failed``, the names of the failed rules, and ``kept``, which is true if no rule failed.

    Null and empty texts have no words, so all their counts are zero and they fail ``too_short``. Results depend only
    on the text: duplicate rows get identical results, other columns have no effect, and empty input stays empty.
    Each text is processed whole in a single task, which needs up to 250 bytes of memory per word.
    """
    text = text_or_empty(text_col)

    def measure_repetition(texts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch([texts], ["text"])], _BLOCK_BYTES)
        return pa.concat_arrays(
            [
                _compute_repetition_stats(block["text"], rules.repeat_words)
                for block in blocks
            ]
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = (
        F.arrow_udf(measure_repetition, _REPETITION_SCHEMA)(text.cast("binary"))
        .withField("n_symbols", F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"))
        .withField(
            "n_dup_lines",
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
        )
    )
    failed = _failed_rules(column(output_col), rules)
    assessment = (
        column(output_col)
        .withField("failed", failed)
        .withField("kept", F.size(failed) == 0)
    )
    return documents.withColumn(output_col, metrics).withColumn(output_col, assessment)


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving the input schema."""
    temp_col = "_" + max(documents.columns, key=len)
    return (
        assess_quality(documents, rules, text_col, temp_col)
        .filter(column(temp_col)["kept"])
        .drop(temp_col)
    )


def _failed_rules(metrics: Column, rules: QualityRules) -> Column:
    failure_conditions = {
        TOO_SHORT: metrics["n_words"] < rules.min_words,
        REPEATED_WORDS: 100 * metrics["n_repeat_words"]
        > rules.max_word_percent * metrics["n_words"],
        REPEATED_CHARS: 100 * metrics["repeat_chars"]
        > rules.max_char_percent * metrics["word_chars"],
        LONG_REPEAT: metrics["longest_repeat"] > rules.max_repeat_length,
    }
    return F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )


def _compute_repetition_stats(
    texts: pa.BinaryArray, repeat_words: int
) -> pa.StructArray:
    """Compute the ``_REPETITION_SCHEMA`` fields for a block of texts using a single suffix array."""
    tokens = pc.ascii_split_whitespace(texts.view(pa.string()))
    non_empty = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(non_empty)
    word_text_ids = pc.list_parent_indices(tokens).filter(non_empty).to_numpy()
    n_words = np.bincount(word_text_ids, minlength=len(texts))

    # Give each text its own symbol range and a trailing sentinel, so that repeats cannot cross text boundaries.
    text_offsets = lengths_to_offsets(n_words + 1)
    word_positions = np.arange(len(words)) + word_text_ids
    symbols = np.repeat(np.arange(len(texts)) << 32, n_words + 1)
    char_counts = np.zeros(text_offsets[-1], np.int64)
    symbols[word_positions] += words.dictionary_encode().indices.to_numpy() + 1
    char_counts[word_positions] = pc.utf8_length(words).to_numpy()
    char_offsets = lengths_to_offsets(char_counts)

    repeats = maximal_repeats(symbols, repeat_words)
    starts, ends = merge_repeat_spans(repeats)
    repeat_text_ids, span_text_ids = (
        np.searchsorted(text_offsets, positions, "right") - 1
        for positions in (repeats.start, starts)
    )

    def aggregate_by_text(
        ufunc: np.ufunc, text_ids: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        ufunc.at(result := np.zeros(len(texts), np.int64), text_ids, values)
        return result

    def collect_by_text(text_ids: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
        return to_list_array(
            pa.record_batch(fields).to_struct_array(),
            np.bincount(text_ids, minlength=len(texts)),
        )

    stats = {
        "n_words": n_words,
        "word_chars": np.diff(char_offsets[text_offsets]),
        "n_repeat_words": aggregate_by_text(np.add, span_text_ids, ends - starts),
        "repeat_chars": aggregate_by_text(
            np.add, span_text_ids, char_offsets[ends] - char_offsets[starts]
        ),
        "longest_repeat": aggregate_by_text(
            np.maximum, repeat_text_ids, repeats.length
        ),
        "repeats": collect_by_text(
            repeat_text_ids,
            **repeats._replace(
                start=repeats.start - text_offsets[repeat_text_ids]
            )._asdict(),
        ),
        "covered": collect_by_text(
            span_text_ids,
            start=starts - text_offsets[span_text_ids],
            end=ends - text_offsets[span_text_ids],
        ),
    }
    return pa.record_batch(stats).to_struct_array()
