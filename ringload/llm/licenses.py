"""Detect license text in documents by diagonal voting on shared word k-grams, using only Spark SQL expressions."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringload.functions.columns import column
from ringload.llm.frames import keep, text_or_empty
from ringload.llm.license_templates import NOTICES, PHRASES, LicenseTemplate

# Words are separated by ASCII control characters, spaces and punctuation. These are listed individually because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_MIN_SIMILARITY = 0.8
# Prefilter cost grows with total template length, so skip it when the templates are this many times longer than the text.
_PREFILTER_RATIO = 8
# Broadcast the template k-grams only if the total template length is within this limit.
_MAX_BROADCAST_CHARS = 2_000_000
_DOCUMENT_KEY_COLS = ["doc_id", "text_hash"]


def tokenize_license_text(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return _words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    gram_words: int = 3,
    max_drift: int = 4,
    min_similarity: float = _MIN_SIMILARITY,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all document spans that match a license template.

    Each shared k-gram votes for the diagonal ``document position - template position``. Inserting or deleting a
    word shifts the rest of a notice to an adjacent diagonal, so diagonals at most ``max_drift`` apart are merged.
    Each span is then verified at the word level: its ``similarity`` is the number of matching words divided by the
    length of the span or the template, whichever is longer. Exact templates must match fully on a single diagonal.
    Notices for different licenses can differ by just one word, so when notices overlap only the best-matching
    label is kept, with ties broken by span length. Matches of exact templates are always kept.

    Returns ``doc_id``, ``text_hash`` (to distinguish rows with the same ID), ``label``, ``exact``, ``first_word``
    and ``last_word`` (zero-based, inclusive) and ``similarity``. Null and short texts produce no spans, spans from
    duplicate rows are deduplicated, and other columns are ignored. Templates need at least ``gram_words`` words.
    Each text is tokenized in a single task regardless of length, using about 150 bytes per word. Empty input
    returns no rows.
    """
    template_kgrams_df = _build_template_kgrams(
        documents.sparkSession, templates, gram_words
    )
    tokenized_df = documents.select(
        *_document_key_columns(id_col, text_col),
        tokenize_license_text(text_or_empty(text_col)).alias("words"),
    )
    matches_df = _explode_kgrams(tokenized_df, _DOCUMENT_KEY_COLS, gram_words).join(
        template_kgrams_df, "hash"
    )

    template_cols = ["template", "label", "exact", "template_words"]
    is_kgram_match = F.col("gram") == F.col("template_gram")
    diagonals_df = matches_df.groupBy(
        *_DOCUMENT_KEY_COLS,
        *template_cols,
        (F.col("position") - F.col("template_position")).alias("diagonal"),
    ).agg(F.collect_set(F.when(is_kgram_match, F.col("position"))).alias("votes"))
    diagonal_window = Window.partitionBy(*_DOCUMENT_KEY_COLS, "template").orderBy(
        "diagonal"
    )
    # Allow less drift for short templates so that consecutive mentions are not merged.
    allowed_drift = F.when(F.col("exact"), 0).otherwise(
        F.least(F.lit(max_drift), F.floor(F.col("template_words") / 4))
    )
    is_band_start = F.coalesce(
        F.col("diagonal") - F.lag("diagonal").over(diagonal_window) > allowed_drift,
        F.lit(True),
    )
    covered_positions = F.flatten(
        F.transform("votes", lambda start: F.sequence(start, start + gram_words - 1))
    )
    bands_df = (
        diagonals_df.withColumns(
            {"opens": is_band_start.cast("int"), "covered": covered_positions}
        )
        .withColumn("band", F.sum("opens").over(diagonal_window))
        .groupBy(*_DOCUMENT_KEY_COLS, *template_cols, "band")
        .agg(
            _distinct_union(F.col("covered")).alias("in_document"),
            _distinct_union(
                F.transform("covered", lambda position: position - F.col("diagonal"))
            ).alias("in_template"),
        )
    )
    first_word = F.array_min("in_document").cast("long")
    last_word = F.array_max("in_document").cast("long")
    similarity = F.least(F.size("in_document"), F.size("in_template")) / F.greatest(
        "template_words", last_word - first_word + 1
    )
    spans_df = bands_df.select(
        *_DOCUMENT_KEY_COLS,
        "label",
        "exact",
        first_word.alias("first_word"),
        last_word.alias("last_word"),
        similarity.alias("similarity"),
    )
    return _keep_most_specific_spans(
        spans_df.filter(
            F.col("similarity") >= F.when(F.col("exact"), 1.0).otherwise(min_similarity)
        )
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the sorted ``spans`` from :func:`find_license_spans` for each input row.

    A null text has no words and no spans. Rows with duplicate or null IDs each get the spans of their own text.
    The call eagerly scans the documents once to count words and filter out texts that are missing too many words from
    every template. The counts and candidate texts are materialized, and only the candidates are split into k-grams.
    """
    prefiltered_df = keep(_prefilter_documents(documents, templates, id_col, text_col))
    candidates_df = prefiltered_df.filter(F.isnotnull("text"))
    excluded_df = prefiltered_df.filter(F.isnull("text"))
    span_struct = F.struct("first_word", "last_word", "label", "exact", "similarity")
    spans_df = (
        find_license_spans(candidates_df, templates)
        .groupBy(
            F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")
        )
        .agg(F.sort_array(F.collect_list(span_struct)).alias("spans"))
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("found_id")) & (
        F.col("text_hash") == F.col("found_hash")
    )
    scanned_df = candidates_df.select(
        *_document_key_columns("doc_id", "text"), "n_words"
    ).join(spans_df, join_condition, "left")
    empty_spans = F.array().cast(spans_df.schema["spans"].dataType)
    return scanned_df.select(
        "doc_id", "n_words", F.coalesce("spans", empty_spans).alias("spans")
    ).union(excluded_df.select("doc_id", "n_words", empty_spans))


def _prefilter_documents(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate],
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``text`` for each row, nulling out texts that cannot match any template.

    A template word that is missing from a text cannot match in any span, which gives an upper bound on similarity.
    """

    def build_template_struct(template: LicenseTemplate) -> Column:
        min_similarity = F.lit(1.0 if template.exact else _MIN_SIMILARITY)
        return F.struct(
            _tokenize_case_insensitive(F.lit(template.text)).alias("words"),
            min_similarity.alias("least"),
        )

    def can_match(template_struct: Column) -> Column:
        word_count = F.size(template_struct["words"])
        missing_count = F.size(F.array_except(template_struct["words"], "present"))
        return (
            F.try_divide(word_count - missing_count, word_count)
            >= template_struct["least"]
        )

    template_structs = F.array(*map(build_template_struct, templates))
    should_prefilter = (
        F.octet_length("text")
        >= sum(len(template.text) for template in templates) // _PREFILTER_RATIO
    )
    shared_words = F.when(
        should_prefilter,
        F.array_intersect(
            "words", F.array_distinct(F.flatten(template_structs["words"]))
        ),
    )
    is_candidate = F.isnull("present") | F.exists(template_structs, can_match)
    return (
        documents.select(
            column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")
        )
        .withColumn("words", _tokenize_case_insensitive(F.col("text")))
        .withColumns({"n_words": F.size("words").cast("long"), "present": shared_words})
        .select("doc_id", "n_words", F.when(is_candidate, F.col("text")).alias("text"))
    )


def _tokenize_case_insensitive(text: Column) -> Column:
    """Split text into uppercased words, as a cheaper, coarser alternative to :func:`tokenize_license_text`.

    The token count is the same, and tokens that are equal under that function are also equal under this one.
    Unlike lowercasing, uppercasing is not context-sensitive. The collation makes it independent of the JVM locale.
    """
    return _words(F.upper(text.cast("string collate UNICODE")).cast("string"))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _keep_most_specific_spans(spans_df: DataFrame) -> DataFrame:
    """Drop non-exact spans if the best non-exact match for any of their words has a different label."""
    ranking_key = F.struct(
        "similarity", F.col("last_word") - F.col("first_word"), "label"
    )
    best_match = F.max(F.when(~F.col("exact"), ranking_key)).over(
        Window.partitionBy(*_DOCUMENT_KEY_COLS, "word")
    )
    span_words_df = spans_df.withColumn(
        "word", F.explode(F.sequence("first_word", "last_word"))
    ).withColumn("best", best_match)
    should_keep = F.bool_and(F.col("exact") | (F.col("best.label") == F.col("label")))
    return (
        span_words_df.groupBy(spans_df.columns)
        .agg(should_keep.alias("stays"))
        .filter("stays")
        .drop("stays")
    )


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        column(id_col).alias("doc_id"),
        F.xxhash64(text_or_empty(text_col)).alias("text_hash"),
    ]


def _distinct_union(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def _explode_kgrams(
    tokenized_df: DataFrame, carried: Sequence[str], gram_words: int
) -> DataFrame:
    """Explode the ``words`` column into one row per k-gram, with its position, hash and the ``carried`` columns."""
    kgram_count = F.greatest(F.size("words") - gram_words + 1, F.lit(0))
    shifted_words = [
        F.slice("words", offset + 1, kgram_count).alias(f"word{offset}")
        for offset in range(gram_words)
    ]
    # Use posexplode_outer so Catalyst does not infer a filter that would tokenize every text a second time.
    kgrams_df = tokenized_df.select(
        *carried,
        F.posexplode_outer(F.arrays_zip(*shifted_words)).alias("position", "gram"),
    )
    return kgrams_df.withColumn("hash", F.xxhash64("gram"))


def _build_template_kgrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], gram_words: int
) -> DataFrame:
    template_structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in t._asdict().items()))
        for t in templates
    ]
    templates_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.array(*template_structs)).alias("template", "fields")
    )
    templates_df = templates_df.select("template", "fields.*").withColumn(
        "words", tokenize_license_text(F.col("text"))
    )
    too_short_error = F.raise_error(
        F.concat(F.lit(f"a template needs {gram_words} words: "), "text")
    )
    word_count = F.when(F.size("words") >= gram_words, F.size("words")).otherwise(
        too_short_error
    )
    validated_df = templates_df.withColumn("template_words", word_count)
    kgrams_df = _explode_kgrams(
        validated_df, ["template", "label", "exact", "template_words"], gram_words
    ).withColumnsRenamed({"position": "template_position", "gram": "template_gram"})
    return (
        F.broadcast(kgrams_df)
        if sum(len(template.text) for template in templates) <= _MAX_BROADCAST_CHARS
        else kgrams_df
    )
