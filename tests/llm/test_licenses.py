import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ringload.llm import licenses
from ringload.llm.license_templates import NOTICES, LicenseTemplate
from ringload.llm.licenses import find_license_spans, scan_licenses
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    uses_python_udf,
)

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_phrase_matches(text):
    words = reference_tokenize(text)
    candidates = (
        (start, phrase) for start in range(len(words)) for phrase in LICENSE_PHRASES
    )
    return tuple(
        (start, LICENSE_PHRASES[phrase])
        for start, phrase in candidates
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def test_exact_phrases_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        *LICENSE_PHRASES,
        "CC BY-NC",
        "cc by",
        "under the MIT",
        "the mit license",
        "Apache_License,Version 2.0",
        "é",
        "version 20",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, rng.choice([" ", "\n", "-"]).join(rng.choices(fragments, k=12)))
        for n in range(150)
    ]
    rows += [
        rows[-1],
        (rows[-1][0], "cc by nc cc by nc"),
        (None, "UNDER THE MIT LICENSE"),
        (1, "under the mİt license"),
    ]

    scanned_df = scan_licenses(
        documents(spark, rows, ("words", "label", "spans", "hash"))
    )

    assert not uses_python_udf(scanned_df)
    actual = [
        (
            r.doc_id,
            r.n_words,
            tuple((s.first_word, s.label) for s in r.spans if s.exact),
        )
        for r in scanned_df.collect()
    ]
    assert Counter(actual) == Counter(
        (i, len(reference_tokenize(text)), reference_phrase_matches(text))
        for i, text in rows
    )


def test_edited_notice_merges_adjacent_diagonals_into_one_span(spark):
    notice = reference_tokenize(NOTICES[0].text)
    edited_notice = [*notice[:10], "really", "truly", *notice[10:20], *notice[21:]]
    filler = generate_text(random.Random(2), 50)
    rows = [
        (1, f"{filler} {' '.join(edited_notice)} {filler}"),
        (2, f"{' '.join(notice[:14])} {filler} {' '.join(notice[14:])}"),
        (3, " ".join(notice * 2)),
        (4, "This work is licensed under the GNU General Public License, version 3."),
    ]
    spans_df = find_license_spans(documents(spark, rows)).select(
        "doc_id", "label", "first_word", "last_word", "similarity"
    )
    num_words = len(notice)
    assert sorted(map(tuple, spans_df.collect())) == [
        (
            1,
            "mit",
            50,
            50 + num_words,
            pytest.approx((num_words - 1) / (num_words + 1)),
        ),
        (3, "mit", 0, num_words - 1, 1.0),
        (3, "mit", num_words, 2 * num_words - 1, 1.0),
        (4, "gpl", 4, 9, 1.0),
    ]


def test_license_variants_match_only_their_own_label(spark):
    cc_template = "Creative Commons Attribution{} 4.0 International License"
    gnu_template = "under the terms of the GNU {} General Public License as published by the Free Software Foundation"
    notices = {
        "cc-by": cc_template.format(""),
        "cc-by-nd": cc_template.format("-NoDerivatives"),
        "cc-by-sa": cc_template.format("-ShareAlike"),
        "cc-by-nc": cc_template.format("-NonCommercial"),
        "cc-by-nc-sa": cc_template.format("-NonCommercial-ShareAlike"),
        "cc-by-nc-nd": cc_template.format("-NonCommercial-NoDerivatives"),
        "gpl": gnu_template.format(""),
        "lgpl": gnu_template.format("Lesser"),
        "agpl": gnu_template.format("Affero"),
    }
    rows = list(
        enumerate([*notices.values(), " or else in part ".join(notices.values())])
    )
    scanned_rows = scan_licenses(documents(spark, rows)).orderBy("doc_id").collect()
    assert [{span.label for span in row.spans} for row in scanned_rows] == [
        *({label} for label in notices),
        set(notices),
    ]


def assert_prefilter_keeps_all_matches(spark, rows, *templates):
    df = documents(spark, rows)
    span_cols = ["first_word", "last_word", "label", "exact", "similarity"]
    scanned_rows = scan_licenses(df, *templates).collect()
    unfiltered_spans = (
        find_license_spans(df, *templates).select("doc_id", *span_cols).collect()
    )
    assert unfiltered_spans and {
        (r.doc_id, *span) for r in scanned_rows for span in r.spans
    } == set(map(tuple, unfiltered_spans))
    assert Counter(r[:2] for r in scanned_rows) == Counter(
        (i, len(reference_tokenize(text))) for i, text in rows
    )


def test_scan_reads_input_once_and_searches_only_prefiltered_documents(
    spark, monkeypatch
):
    searched_dfs = []
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def spy_find_license_spans(candidates_df, *args, **kwargs):
        searched_dfs.append(candidates_df)
        return find_license_spans(candidates_df, *args, **kwargs)

    monkeypatch.setattr(licenses, "find_license_spans", spy_find_license_spans)
    filler = generate_text(random.Random(3), 200)
    suffixes = [
        "",
        "the source of this software is free to use",
        "license MIT under the",
        "under the MIT license",
    ]
    df = documents(
        spark,
        [(doc_id, f"{filler} {suffix}") for doc_id, suffix in enumerate(suffixes)],
    )
    scanned_rows = scan_licenses(df.mapInArrow(count_rows, df.schema)).collect()
    assert [row.doc_id for row in scanned_rows if row.spans] == [
        3
    ] and rows_read.value == len(scanned_rows) == 4
    assert sorted(row.doc_id for row in searched_dfs[0].collect()) == [2, 3]


def test_prefilter_keeps_notices_near_similarity_threshold(spark):
    rng = random.Random(4)
    filler, variants = generate_text(rng, 80), []
    for words in (reference_tokenize(notice.text) for notice in NOTICES):
        for num_edits in range(len(words) // 5 + 2):
            start = rng.randrange(len(words) - num_edits + 1)
            variants += [
                words[num_edits:],
                [*words[:start], *["x"] * num_edits, *words[start + num_edits :]],
            ]
    rows = [
        (100 + n, f"{filler} Straße {' '.join(words).title()}")
        for n, words in enumerate(variants)
    ]
    assert_prefilter_keeps_all_matches(
        spark,
        [*make_edge_case_rows(), *rows, rows[0], (100, filler), (None, rows[0][1])],
    )


def test_prefilter_is_independent_of_script_and_locale(spark):
    # Synthetic data: phrases with context- or locale-sensitive case mappings, and every character embedded in a word.
    templates = [
        LicenseTemplate("el", "ΟΡΟΙ ΤΗΣ ΑΔΕΙΑΣ", exact=True),
        LicenseTemplate("en", "in its license", exact=True),
    ]
    all_chars_text = " ".join(
        f"a{chr(code_point)}b"
        for code_point in range(0x20000)
        if not 0xD800 <= code_point < 0xE000
    )
    rows = list(
        enumerate(
            [
                "ΟΡΟΙ ΤΗΣ.ΑΔΕΙΑΣ.Α",
                "é in its license",
                "é IN ITS LICENSE",
                "ın its license",
                all_chars_text,
            ]
        )
    )
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        assert_prefilter_keeps_all_matches(spark, rows, templates)
    finally:
        locale.setDefault(original_locale)


def test_scan_finds_phrase_in_invalid_utf8(spark):
    # Synthetic data: multi-byte sequences that are truncated before a space.
    invalid_utf8 = b"caf\xc3 \xe2\x82 \xf0 " * 30 + b"under the MIT license \xff"
    df = spark.range(1).withColumn("body", F.lit(invalid_utf8).cast("string"))
    (row,) = scan_licenses(df, id_col="id", text_col="body").collect()
    assert (row.n_words, [(span.first_word, span.label) for span in row.spans]) == (
        95,
        [(90, "mit")],
    )


def test_scan_rejects_template_without_words_even_with_no_candidates(spark):
    with pytest.raises(Exception, match="a template needs 3 words"):
        scan_licenses(
            documents(spark, [(1, "a b c")]), [LicenseTemplate("none", "--")]
        ).collect()


def test_rejects_template_shorter_than_ngram_size(spark):
    with pytest.raises(Exception, match="a template needs 3 words"):
        find_license_spans(
            documents(spark, [(1, "a b c")]), [LicenseTemplate("gpl", "GPL v3")]
        ).collect()


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
