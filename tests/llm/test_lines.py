import random
from collections import Counter
from fractions import Fraction
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ringload.llm.frames import Workspace
from ringload.llm.lines import _prefix_pairs, dedup_lines
from ringload.llm.queries import remove_repeated_lines
from tests.llm.samples import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    uses_python_udf,
)
from tests.support import get_data_dir, input_rows


def reference_deduplicate_lines(rows, threshold):
    seen_word_sets, deduplicated = [], {}
    for doc_id, text in sorted(rows):
        unique_lines = []
        for line in text.split("\n"):
            words = set(line.lower().encode().split())
            if not any(
                words and Fraction(len(words & other), len(words | other)) >= threshold
                for other in seen_word_sets
            ):
                unique_lines.append(line)
            seen_word_sets.append(words)
        deduplicated[doc_id] = "\n".join(unique_lines)
    return deduplicated


@pytest.mark.parametrize(
    ("threshold", "frequent_level"), [("0.8", 40), ("0.8", 6), ("0.55", 40), ("0.5", 0)]
)
def test_dedup_lines_matches_brute_force(spark, monkeypatch, threshold, frequent_level):
    monkeypatch.setattr("ringload.llm.lines._FREQUENT_LEVEL", frequent_level)
    rng = random.Random(1)
    lines = [
        generate_text(rng, int(120 ** rng.random()), rng.choice([12, 5000]))
        for _ in range(250)
    ]
    base_line = generate_text(rng, 40)
    lines += [apply_random_edits(rng, base_line, n % 5) for n in range(150)] + [
        "",
        " \t",
    ] * 5
    for _ in range(400):
        words = apply_random_edits(rng, rng.choice(lines), rng.randrange(3)).split(" ")
        lines.append(rng.choice(" \t").join(words[rng.randrange(3) :]).upper())
    rng.shuffle(lines)
    rows = [(n * 7919 % 1000 - 500, "\n".join(lines[n::130])) for n in range(130)]

    result_df = dedup_lines(documents(spark, rows), float(threshold))

    assert not uses_python_udf(result_df)
    assert dict(
        result_df.select("doc_id", "text").collect()
    ) == reference_deduplicate_lines(rows, Fraction(threshold))


@pytest.fixture
def joined(monkeypatch):
    """Record the number of candidate pairs each prefix join produces, before any filtering."""
    pair_counts = []

    def count_pairs(*args):
        pair_counts.append((pairs_df := _prefix_pairs(*args)).count())
        return pairs_df

    monkeypatch.setattr("ringload.llm.lines._prefix_pairs", count_pairs)
    return pair_counts


def test_templated_lines_are_not_paired_on_single_shared_word(spark, joined):
    rng = random.Random(2)
    # Three placeholders with 50 values each, so a line shares its rarest word with over a thousand others.
    rows = [
        (n, "order a{} of b{} for c{}".format(*rng.choices(range(50), k=3)))
        for n in range(60_000)
    ]
    non_empty_df = dedup_lines(documents(spark, rows)).filter("text != ''")
    assert non_empty_df.count() == len({text for _, text in rows}) and joined[
        0
    ] < 25 * len(rows)


def test_lines_of_very_different_lengths_are_not_paired(spark, joined):
    # Lines in a group share their two rarest words, and each group has one line of each length.
    common_words = [f"w{n}" for n in range(160)]
    lengths = (8, 20, 60, 160)
    lines = [
        " ".join([f"a{group}", f"b{group}", *common_words[:length]])
        for group in range(5)
        for length in lengths
    ]
    assert (
        dedup_lines(documents(spark, list(enumerate(lines))), 1.0)
        .filter("text = ''")
        .count()
        == 0
    )
    assert joined[0] == len(lines)


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    rows = make_edge_case_rows() + [
        (20, "a b c d e\n\nA B C D\n\nb c d\ne d c b a a"),
        (21, "p q r s t u v w x\np q r s t u v w y\none"),
        (22, "same line\nsame line"),
        (22, "same line\nsame line"),
        (None, "two words"),
    ]
    actual = dedup_lines(
        documents(
            spark, rows, ("doc", "spot", "row", "numbers", "a.b", "removed_lines")
        )
    ).collect()

    expected_changes = {
        4: ("", [0]),
        20: ("a b c d e\n\n\nb c d", [2, 5]),
        21: ("p q r s t u v w x", [1, 2]),
        22: ("same line", [1]),
    }
    expected = [
        (doc_id, *expected_changes.get(doc_id, (text, []))) for doc_id, text in rows
    ]
    assert Counter(
        str((row.doc_id, row.text, row.removed_lines)) for row in actual
    ) == Counter(map(str, expected))
    assert {row[2:7] for row in actual} == {("extra",) * 5}


def test_duplicate_rows_are_not_paired_with_each_other(spark, joined):
    rows = [(1, "a b c d e f g h i j\na b c d e f g h i k\na b c d e f g h i j")] * 3000
    assert dedup_lines(documents(spark, rows)).groupBy(
        "removed_lines"
    ).count().collect() == [([1, 2], 3000)]
    assert joined[0] < 100


def test_splits_words_on_ascii_whitespace_only(spark):
    separators = [" ", "\t", "\r", "\f", "\v", " \t\r", "\N{NO-BREAK SPACE}"]
    text = "\n".join(
        separator.join(["red", "green", "blue"]) for separator in separators
    )

    assert dedup_lines(documents(spark, [(1, text)])).first().removed_lines == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_corpus_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.001")
    rows = [(row["doc_id"], row["text"]) for row in input_rows(data_dir, "documents")]
    result_df = remove_repeated_lines(spark, data_dir).select("doc_id", "text")
    assert (
        dict(result_df.collect())
        == reference_deduplicate_lines(rows, Fraction(4, 5))
        != dict(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_plans_avoid_python_udfs_and_per_row_copies_of_frequency_table(
    spark, monkeypatch
):
    saved_dfs, original_save = [], Workspace.save
    monkeypatch.setattr(
        Workspace,
        "save",
        lambda workspace, df: saved_dfs.append(df) or original_save(workspace, df),
    )
    dedup_lines(documents(spark, [(1, "a b c d e\na b c d")]))
    assert saved_dfs and not any(
        uses_python_udf(df) or " AS levels" in get_physical_plan(df) for df in saved_dfs
    )


def test_staging_tables_are_written_without_dictionary_encoding(spark, monkeypatch):
    encodings, original_save = set(), Workspace.save

    def save_and_record_encodings(workspace, df):
        saved_df = original_save(workspace, df)
        for file_uri in saved_df.inputFiles():
            metadata = pq.read_metadata(urlparse(file_uri).path).to_dict()
            column_chunks = (
                chunk
                for row_group in metadata["row_groups"]
                for chunk in row_group["columns"]
            )
            encodings.update(
                name for chunk in column_chunks for name in chunk["encodings"]
            )
        return saved_df

    monkeypatch.setattr(Workspace, "save", save_and_record_encodings)
    dedup_lines(documents(spark, [(1, "a b c d e\na b c d\n" * 50)]))
    assert "PLAIN" in encodings and not any("DICTIONARY" in name for name in encodings)
