import math
import random
import string
from collections import Counter

import pytest

from ringload.llm import language_model
from ringload.llm.language_model import score_documents
from tests.llm.samples import documents, make_edge_case_rows, generate_text

PRIOR = 200.0


def reference_losses(rows, target_ids, order):
    """Yield each document's leave-one-out target and background losses, computed from in-memory n-gram counts."""
    normalised_texts = ((text or "").replace("İ", "I") for _, text in rows)
    doc_words = [
        [
            word.decode().strip(string.punctuation).lower()
            for word in text.encode().split()
        ]
        for text in normalised_texts
    ]
    word_counts = Counter(word for words in doc_words for word in words if word)
    vocabulary = {word for word, count in word_counts.items() if count >= 2}
    doc_tokens = [
        ["<s>"] * order
        + [word if word in vocabulary else "<?>" for word in words if word]
        + ["</s>"]
        for words in doc_words
    ]

    def count_ngrams(tokens):
        ends = range(order + 1, len(tokens) + 1)
        ngrams = [
            tuple(tokens[end - n : end]) for end in ends for n in range(1, order + 1)
        ]
        return Counter(ngrams) + Counter(("after", *ngram[:-1]) for ngram in ngrams)

    doc_counts = list(map(count_ngrams, doc_tokens))
    training_masks = [[doc_id in target_ids for doc_id, _ in rows], [True] * len(rows)]
    models = [Counter(), Counter()]
    for model, mask in zip(models, training_masks):
        for counts in (
            counts for counts, included in zip(doc_counts, mask) if included
        ):
            model.update(counts)
    for doc_index, tokens in enumerate(doc_tokens):
        losses = []
        for model, mask in zip(models, training_masks):
            scale = models[0]["after",] / model["after",]
            bits = 0.0
            for end in range(order + 1, len(tokens) + 1):
                probability = 1 / (len(vocabulary) + 2)
                for n in range(1, order + 1):
                    ngram, weight = tuple(tokens[end - n : end]), (
                        PRIOR if n > 1 else len(vocabulary) + 2
                    )
                    ngram_count, context_count = (
                        model[key] - mask[doc_index] * doc_counts[doc_index][key]
                        for key in (ngram, ("after", *ngram[:-1]))
                    )
                    probability = (scale * ngram_count + weight * probability) / (
                        scale * context_count + weight
                    )
                bits -= math.log2(probability)
            losses.append(bits / (len(tokens) - order))
        yield rows[doc_index][0], len(tokens) - order, *losses


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.mark.parametrize("order", [1, 2, 3, 8])
def test_losses_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "_GRAMS_PER_BUCKET", 20_000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUCKET", 100_000)
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        (99, "istanbul"),
        *((100 + n, generate_text(rng, n, 60)) for n in range(80)),
    ]
    target_ids = {-5, 3, *range(100, 180, 3)}
    df = documents(spark, rows, ("target", "score"))

    scores_df = score_documents(
        df, ids(spark, [*target_ids, 3, None]), order, block_bytes=3000
    )

    def sort_key(row):
        return row[0] or 0, row[1]

    for actual, expected in zip(
        sorted(scores_df.collect(), key=sort_key),
        sorted(reference_losses(rows, target_ids, order), key=sort_key),
        strict=True,
    ):
        assert (
            actual[:4] == pytest.approx(expected)
            and actual.score == actual.target_loss - actual.background_loss
        )


def test_rare_words_are_kept_in_large_vocabulary(spark):
    num_common_words = 2**18 + 1000
    common_texts = [
        " ".join(f"w{n}" for n in range(start, num_common_words, 20))
        for start in range(20)
    ]
    rows = list(
        enumerate(["ours", "ours", "theirs", "theirs", "once", *common_texts * 3])
    )
    scores = {
        row.doc_id: row
        for row in score_documents(
            documents(spark, rows), ids(spark, [0]), order=1
        ).collect()
    }
    # The target is one word plus the end token. The vocabulary is every repeated word plus the unknown and end tokens.
    vocabulary_size = num_common_words + 2 + 2
    assert scores[1].target_loss == pytest.approx(
        math.log2((2 + vocabulary_size) / 2), rel=1e-12
    )
    assert scores[2].target_loss == pytest.approx(
        scores[1].target_loss + 0.5, rel=1e-12
    )
    assert scores[1].score < scores[2].score


def test_unlabelled_in_domain_documents_score_lowest(spark):
    rng = random.Random(2)

    def make_sequential_text():
        return " ".join(
            f"w{(start + n) % 50}"
            for start in rng.sample(range(50), 5)
            for n in range(12)
        )

    def make_shuffled_text():
        return " ".join(rng.sample(make_sequential_text().split(), 60))

    rows = [
        (n, make_sequential_text() if n % 2 else make_shuffled_text())
        for n in range(300)
    ]
    scores = dict(
        score_documents(documents(spark, rows), ids(spark, range(1, 150, 2)))
        .select("doc_id", "score")
        .collect()
    )
    assert (
        max(scores[n] for n in range(151, 300, 2))
        < 0
        < min(scores[n] for n in range(0, 300, 2))
    )


def test_handles_empty_input_and_empty_target_set(spark):
    assert score_documents(documents(spark, []), ids(spark, [1])).count() == 0
    scores = score_documents(
        documents(spark, [(1, "a a b"), (2, None)]), ids(spark, [])
    ).collect()
    assert [row.target_loss for row in scores] == pytest.approx([math.log2(3)] * 2)
