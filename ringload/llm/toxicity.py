"""Predict toxicity categories with a chain of linear classifiers (Read et al., 2011)."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringload.functions.columns import column, quoted
from ringload.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    splitmix64,
    iter_text_blocks,
)
from ringload.llm.frames import Workspace, text_or_empty
from ringload.llm.linear import Features, fit_logistic, predict_probabilities
from ringload.llm.selection import select_features

# Categories for corpora that only have a binary toxicity label. They are language-independent measures of how a
# toxic text uses toxicity-related terms: occurrences per word, distinct terms, and total occurrences.
DERIVED_CATEGORIES = ("dense", "varied", "sustained")

_BLOCK_BYTES = 4 * 2**20
# Word prefixes also count as terms, so the model generalizes to unseen inflections.
_STEM_LENGTHS = (4, 6)
# Minimum factor by which a term must raise a category's odds. Otherwise common words would pass on text length alone.
_MIN_ODDS_RATIO = 4.0
# Value of the constant feature. A large value needs only a small weight, which regularization barely affects.
_INTERCEPT = 4.0
_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION)), np.uint8
)


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain with one linear model per category, each using term counts and earlier models' probabilities."""

    categories: tuple[str, ...]
    terms: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]

    def predict(self, features: Features) -> np.ndarray:
        """Return a probability for each row and category."""
        for weights in self.weights:
            features = features.with_column(predict_probabilities(features, weights))
        return features.dense[:, 1:]


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int, id_col: str = "doc_id"
) -> DataFrame:
    """Sample at most ``max_rows`` rows of ``labels`` by hash and join them with the documents' ``text`` column.

    The limit lets the labels be broadcast, which avoids shuffling the documents. Rows with a null id never match.
    """
    sampled_labels = labels.orderBy(
        F.xxhash64(column(id_col)), *map(column, labels.columns)
    ).limit(max_rows)
    return documents.select(column(id_col), "text").join(
        F.broadcast(sampled_labels.drop("text")), id_col
    )


def fit_chain(
    labelled: DataFrame,
    categories: Sequence[str],
    max_rows: int = 30_000,
    derive: bool = False,
    folds: int = 5,
    penalty: float = 1.0,
    text_col: str = "text",
) -> ToxicityChain:
    """Train a classifier chain on texts with one 0/1 or boolean column per category, in ``categories`` order.

    Training uses at most ``max_rows`` distinct texts, sampled by hash; this is the only size limit. Spark counts
    their terms and selects all terms associated with a category, and only those counts are collected to the driver.
    The feature selection cutoff is tuned by out-of-fold F1 (see :func:`select_features`). Each classifier is
    trained on the out-of-fold probabilities of the preceding classifiers, which are as noisy as its inputs at
    inference time. Its decision threshold maximizes out-of-fold F1.

    With ``derive``, the ``DERIVED_CATEGORIES`` are prepended to the chain. A text is positive for a derived category
    if it is positive for the last category and the corresponding metric is at or above the median of those texts.

    Duplicate texts count once and are positive if any duplicate is. Null labels are treated as negative, and null
    texts as empty. A category with no positive rows, as with an empty table, never flags a text.
    """
    label_cols = [f"label{i}" for i in range(len(categories))]
    label_aggs = [
        F.max(F.coalesce(column(category).cast("boolean").cast("int"), F.lit(0))).alias(
            name
        )
        for category, name in zip(categories, label_cols)
    ]
    with Workspace(labelled.sparkSession) as workspace:
        texts = workspace.save(
            labelled.groupBy(
                F.make_valid_utf8(text_or_empty(text_col)).alias("text")
            ).agg(*label_aggs)
        )
        texts = texts.withColumn("key", F.xxhash64("text"))
        sample = texts.join(
            F.broadcast(texts.select("key").orderBy("key").limit(max_rows)),
            "key",
            "semi",
        )
        terms = _select_vocabulary(sample, label_cols)
        term_counts = _count_terms(sample, terms, label_cols).toArrow().sort_by("key")

    term_ids = term_counts["terms"].combine_chunks()
    coo_arrays = (
        pc.list_parent_indices(term_ids),
        term_ids.flatten(),
        pc.list_flatten(term_counts["counts"]),
    )
    features = _build_features(
        *(array.to_numpy() for array in coo_arrays), len(term_counts), len(terms)
    )
    fold_ids = splitmix64(term_counts["key"].to_numpy()) % np.uint64(folds)
    input_labels = [term_counts[name].to_numpy().astype(float) for name in label_cols]
    feature_mask = select_features(features, input_labels, fold_ids, penalty)
    features = features.only(feature_mask)
    terms = tuple(compress(terms, feature_mask))
    derived_labels = (
        _derive_labels(features, term_counts["words"].to_numpy(), input_labels[-1])
        if derive
        else {}
    )
    weights, thresholds = [], []
    for labels in (*derived_labels.values(), *input_labels):
        out_of_fold = np.zeros(len(term_counts))
        for fold in range(folds):
            held_out = fold_ids == fold
            fold_weights = fit_logistic(features, labels, ~held_out, penalty)
            out_of_fold[held_out] = predict_probabilities(features, fold_weights)[
                held_out
            ]
        weights.append(fit_logistic(features, labels, np.ones(len(labels)), penalty))
        thresholds.append(_best_threshold(out_of_fold, labels))
        features = features.with_column(out_of_fold)
    return ToxicityChain(
        (*derived_labels, *categories), terms, tuple(weights), tuple(thresholds)
    )


def classify(
    documents: DataFrame,
    chain: ToxicityChain,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add a struct column with each category's probability and a ``rejected`` flag.

    A row is rejected if the last category's probability exceeds its threshold. Rows are classified independently,
    without a shuffle, and each text is read in full by one task regardless of its length. Null or empty texts are
    scored like a text with no known terms. An existing ``output_col`` is replaced, and an empty table stays empty.
    """
    fields = ", ".join(f"{quoted(name)}: double" for name in chain.categories)

    @F.arrow_udf(f"struct<{fields}, rejected: boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        vocabulary = pa.array(chain.terms, pa.string())
        blocks = iter_text_blocks([pa.record_batch([texts], ["text"])], _BLOCK_BYTES)
        block_predictions = [
            chain.predict(
                _build_features(
                    *_count_vocabulary_terms(block["text"], vocabulary),
                    len(block),
                    len(vocabulary),
                )
            )
            for block in blocks
        ]
        probabilities = np.concatenate(
            [np.empty((0, len(chain.categories))), *block_predictions]
        )
        rejected = probabilities[:, -1] > chain.thresholds[-1]
        return pa.StructArray.from_arrays(
            [*probabilities.T, rejected], [*chain.categories, "rejected"]
        )

    return documents.withColumn(
        output_col, predict(F.make_valid_utf8(text_or_empty(text_col)))
    )


def drop_toxic(
    documents: DataFrame, chain: ToxicityChain, text_col: str = "text"
) -> DataFrame:
    """Filter out the rows that :func:`classify` rejects, leaving the remaining rows unchanged."""
    temp_col = "_" + max(documents.columns, key=len)
    return (
        classify(documents, chain, text_col, temp_col)
        .filter(~column(temp_col)["rejected"])
        .drop(temp_col)
    )


def _term_occurrences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Tokenize texts and return each token's text index, each token's word id, and the term arrays.

    There is one array per term type (whole word or stem), mapping each word id to its term or null.
    """
    data, offsets = from_binary_array(texts.cast(pa.binary()))
    tokens = pc.ascii_split_whitespace(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    encoded = tokens.flatten().dictionary_encode()
    words = pc.utf8_lower(encoded.dictionary)
    lengths = pc.utf8_length(words)
    term_arrays = [pc.if_else(pc.greater(lengths, 0), words, None)]
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        term_arrays.append(
            pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)
        )
    return (
        pc.list_parent_indices(tokens).to_numpy(),
        encoded.indices.to_numpy(),
        term_arrays,
    )


def _count_vocabulary_terms(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the vocabulary terms in each text. Returns ``(text, term, count)`` arrays sorted by text and term."""
    return _count_occurrences(*_term_occurrences(texts), vocabulary)


def _count_occurrences(
    text_ids: np.ndarray,
    word_ids: np.ndarray,
    term_arrays: list[pa.Array],
    vocabulary: pa.Array,
):
    flat_indices, width = [], max(len(vocabulary), 1)
    for terms in term_arrays:
        term_ids = (
            pc.index_in(terms, value_set=vocabulary).fill_null(-1).to_numpy()[word_ids]
        )
        flat_indices.append(text_ids[term_ids >= 0] * width + term_ids[term_ids >= 0])
    unique_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return unique_indices // width, unique_indices % width, counts


def _build_features(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray, height: int, width: int
) -> Features:
    return Features(
        rows,
        columns,
        np.log1p(counts.astype(float)),
        width,
        np.full((height, 1), _INTERCEPT),
    )


def _derive_labels(
    features: Features, word_counts: np.ndarray, toxic: np.ndarray
) -> dict[str, np.ndarray]:
    occurrences = np.bincount(
        features.rows, np.expm1(features.values).round(), len(toxic)
    )
    metrics = (
        occurrences / word_counts.clip(1),
        np.bincount(features.rows, minlength=len(toxic)),
        occurrences,
    )
    medians = (np.median(metric[toxic > 0]) if toxic.any() else 0 for metric in metrics)
    return {
        name: toxic * (metric >= median)
        for name, metric, median in zip(DERIVED_CATEGORIES, metrics, medians)
    }


def _select_vocabulary(sample: DataFrame, label_cols: list[str]) -> tuple[str, ...]:
    """Select the terms whose texts have a positive rate far above the base rate in at least one category."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            text_ids, word_ids, term_arrays = _term_occurrences(block["text"])
            terms = pa.concat_arrays(term_arrays).drop_null().unique()
            rows, term_ids, _ = _count_occurrences(
                text_ids, word_ids, term_arrays, terms
            )
            subsets = [
                term_ids,
                *(term_ids[block[name].to_numpy()[rows] == 1] for name in label_cols),
            ]
            counts = [np.bincount(subset, minlength=len(terms)) for subset in subsets]
            yield pa.record_batch([terms, *counts], ["term", "texts", *label_cols])

    base_rates = sample.agg(*map(F.avg, label_cols)).first()
    schema = ", ".join(
        ["term string", "texts long", *(f"{name} long" for name in label_cols)]
    )
    totals = (
        sample.mapInArrow(count_document_frequencies, schema)
        .groupBy("term")
        .agg(*(F.sum(c).alias(c) for c in ["texts", *label_cols]))
    )
    g_stats = [
        _g_statistic(F.col(c), F.col("texts"), rate)
        for c, rate in zip(label_cols, base_rates)
        if rate and rate < 1
    ]
    selected_terms = totals.filter(
        F.greatest(F.lit(0.0), F.lit(0.0), *g_stats) > 0
    ).select("term")
    return tuple(sorted(selected_terms.toArrow()["term"].to_pylist()))


def _g_statistic(positives: Column, total: Column, base_rate: float) -> Column:
    """Return a term's G statistic against the base rate, or zero if its odds ratio is below ``_MIN_ODDS_RATIO``."""
    cells = (
        (positives, total * base_rate),
        (total - positives, total * (1 - base_rate)),
    )
    statistic = sum(
        F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)
        for observed, expected in cells
    )
    meets_min_odds = (
        positives * (1 - base_rate) >= _MIN_ODDS_RATIO * (total - positives) * base_rate
    )
    return F.when(meets_min_odds, statistic).otherwise(0.0)


def _count_terms(
    sample: DataFrame, terms: tuple[str, ...], label_cols: list[str]
) -> DataFrame:
    def count_term_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            text_ids, word_ids, term_arrays = _term_occurrences(block["text"])
            rows, term_ids, counts = _count_occurrences(
                text_ids, word_ids, term_arrays, vocabulary
            )
            lengths, word_counts = (
                np.bincount(indices, minlength=len(block))
                for indices in (rows, text_ids)
            )
            list_arrays = [
                to_list_array(values.astype(np.int32), lengths)
                for values in (term_ids, counts)
            ]
            yield pa.record_batch(
                [
                    *block.select(["key", *label_cols]).columns,
                    word_counts,
                    *list_arrays,
                ],
                schema.names,
            )

    vocabulary = pa.array(terms, pa.string())
    label_fields = ", ".join(f"{name} int" for name in label_cols)
    schema = StructType.fromDDL(
        f"key long, {label_fields}, words long, terms array<int>, counts array<int>"
    )
    return sample.mapInArrow(count_term_frequencies, schema)


def _best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """Return the midpoint between adjacent probabilities that maximizes F1, or 1 if nothing should be flagged."""
    negated_scores, inverse = np.unique(-probabilities, return_inverse=True)
    if len(negated_scores) < 2 or not labels.any():
        return 1.0
    true_positives = np.cumsum(np.bincount(inverse, labels))[:-1]
    flagged = np.cumsum(np.bincount(inverse))[:-1]
    best = int(np.argmax(true_positives / (flagged + labels.sum())))
    # Require precision above 50%: a threshold that flags mostly clean texts is not a useful signal.
    return (
        float(-(negated_scores[best] + negated_scores[best + 1]) / 2)
        if 2 * true_positives[best] > flagged[best]
        else 1.0
    )
