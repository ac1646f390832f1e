"""Test the repetition rules against a pure-Python reference implementation. All texts are synthetic."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringload.jobs.equivalents import equivalent_sql
from ringload.llm import queries
from ringload.llm.quality import QualityRules, assess_quality, drop_low_quality
from ringload.llm.suffixes import maximal_repeats, suffix_array, merge_repeat_spans
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)
from tests.support import assert_same_rows, get_data_dir, run_duckdb_sql

SYMBOL_SEQUENCES = st.lists(st.integers(1, 3), max_size=70).map(
    lambda symbols: [*symbols, 0]
)


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[pos]) for pos in covered),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
    }, covered


def make_unique_words(count, prefix="u"):
    return " ".join(f"{prefix}{i:04d}" for i in range(count))


@settings(max_examples=300, deadline=None)
@given(SYMBOL_SEQUENCES)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    order, lcp = suffix_array(np.array(symbols))
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert order.tolist() == expected
    expected_lcp = [
        len(commonprefix([symbols[a:], symbols[b:]]))
        for a, b in zip(expected, expected[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp, 0]


@settings(max_examples=200, deadline=None)
@given(SYMBOL_SEQUENCES, st.integers(1, 5))
def test_maximal_repeats_match_brute_force(symbols, min_length):
    spans = [
        (start, end)
        for start in range(len(symbols))
        for end in range(start + min_length, len(symbols))
    ]
    counts = Counter(tuple(symbols[start:end]) for start, end in spans)
    repeated = {
        (start, end) for start, end in spans if counts[tuple(symbols[start:end])] > 1
    }
    maximal = sorted(
        span
        for span in repeated
        if not {(span[0] - 1, span[1]), (span[0], span[1] + 1)} & repeated
    )

    actual = maximal_repeats(np.array(symbols), min_length)
    assert list(zip(*actual)) == [
        (start, end - start, counts[tuple(symbols[start:end])])
        for start, end in maximal
    ]
    covered = [
        pos
        for start, end in zip(*merge_repeat_spans(actual))
        for pos in range(start, end)
    ]
    assert covered == sorted(
        {pos for start, end in repeated for pos in range(start, end)}
    )


def test_counts_match_reference_with_edge_cases_and_column_name_collisions(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 30)
    texts = [
        "a a a a a",
        "a a a a a a",
        "é " * 100_000,
        f"{passage}\n \n{passage}\n \n{passage}\r\n# <b> 5% & $3 | *",
        # A passage shared by adjacent documents must not count as a repeat in either one.
        passage,
        passage,
        *(generate_text(rng, 300, vocabulary=4) for _ in range(20)),
    ]
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    assessed_df = assess_quality(
        documents(spark, rows, ("quality", "n_words", "kept", "a.b"))
    )
    assert assessed_df.columns == [
        "doc_id",
        "text",
        "quality",
        "n_words",
        "kept",
        "a.b",
    ]
    assert (
        "Exchange" not in get_physical_plan(assessed_df)
        and get_physical_plan(assessed_df).count("measure(") == 1
    )
    actual = assessed_df.collect()
    assert Counter(row[:2] for row in actual) == Counter(rows) and {
        row.kept for row in actual
    } == {"extra"}
    for row in actual:
        counts, covered = reference_quality_counts(row.text)
        assert {name: row.quality[name] for name in counts} == counts
        assert [
            pos for start, end in row.quality.covered for pos in range(start, end)
        ] == sorted(covered)


@pytest.mark.parametrize(
    ("text", "failed"),
    [
        (None, ["too_short"]),
        (make_unique_words(9), ["too_short"]),
        (make_unique_words(10), []),
        (
            f"{make_unique_words(5, 'r')} {make_unique_words(40)} {make_unique_words(5, 'r')}",
            [],
        ),
        (f"a b c d e {make_unique_words(39)} a b c d e", ["repeated_words"]),
        (
            f"{make_unique_words(5, 'long')} {make_unique_words(40)} {make_unique_words(5, 'long')}",
            ["repeated_chars"],
        ),
        (
            f"{make_unique_words(100, 'r')} {make_unique_words(2000)} {make_unique_words(100, 'r')}",
            [],
        ),
        (
            f"{make_unique_words(101, 'r')} {make_unique_words(2000)} {make_unique_words(101, 'r')}",
            ["long_repeat"],
        ),
    ],
    ids=range(8),
)
def test_each_rule_fails_only_past_its_threshold(spark, text, failed):
    df = documents(spark, [(1, text)], ("quality",))
    quality = assess_quality(df).first().quality
    assert (quality.failed, quality.kept) == (failed, not failed)
    assert drop_low_quality(df).collect() == ([] if failed else df.collect())


def test_repeats_report_position_length_and_count(spark):
    df = documents(spark, [(0, "x y"), (1, "p a b c q a b c r a b s")])
    quality = (
        assess_quality(df.coalesce(1), QualityRules(repeat_words=2))
        .collect()[1]
        .quality
    )
    assert (
        quality.repeats == [(1, 3, 2), (5, 3, 2), (9, 2, 3)]
        and quality.longest_repeat == 3
    )


def test_invalid_utf8_is_compared_bytewise(spark):
    # Deliberately corrupted: the byte 0xFF never occurs in valid UTF-8.
    df = spark.range(1).select(
        F.lit(b"\xff b c d e \xff b c d e \xfe b c d e").cast("string").alias("text")
    )
    assert assess_quality(df).select(
        "quality.n_words", "quality.n_repeat_words"
    ).first() == (15, 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        assess_quality(documents(spark, [])).collect()
        == drop_low_quality(documents(spark, [])).collect()
        == []
    )


def test_corpus_query_matches_equivalent_sql(spark):
    data_dir = get_data_dir("sf0.01")
    expected = run_duckdb_sql(equivalent_sql(queries.judge_repetition), data_dir)
    assert set(expected["kept"].to_pylist()) == {True, False}
    assert_same_rows(queries.judge_repetition(spark, data_dir), expected)
