import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from ringload.llm import toxicity
from ringload.llm.queries import fit_toxicity, rate_toxicity
from ringload.llm.toxicity import classify, drop_toxic, fit_chain, labelled_sample
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import get_data_dir

# Nonsense words serve as placeholders for insults and threats.
KEYWORDS_BY_LABEL = {
    "insult": ["grobble", "grobbled", "snarf"],
    "threat": ["zapyou", "bonkyou"],
}
LABELLED_SCHEMA = "doc_id long, text string, insult int, threat int, toxic int"


def generate_labelled_rows(count, seed):
    rng = random.Random(seed)
    for doc_id in range(count):
        flags = [int(rng.random() < 0.15) for _ in KEYWORDS_BY_LABEL]
        keywords = [
            word
            for flag, words in zip(flags, KEYWORDS_BY_LABEL.values())
            for word in rng.choices(words, k=2 * flag)
        ]
        yield doc_id, f"{generate_text(rng, rng.randrange(5, 200))} {', '.join(keywords).upper()}!", *flags, max(
            flags
        )


@pytest.fixture(scope="module")
def chain(spark):
    rows = [
        *generate_labelled_rows(600, 1),
        (None, None, None, None, None),
        (1, "", 0, 0, 0),
        (1, "", 0, 0, 0),
    ]
    return fit_chain(
        spark.createDataFrame(rows, LABELLED_SCHEMA), [*KEYWORDS_BY_LABEL, "toxic"]
    )


def test_predicts_categories_on_held_out_rows(spark, chain):
    for row in classify(
        spark.createDataFrame(list(generate_labelled_rows(300, 2)), LABELLED_SCHEMA),
        chain,
    ).collect():
        assert [round(prob) for prob in row.toxicity[:3]] == [
            row.insult,
            row.threat,
            row.toxic,
        ]
        assert row.toxicity.rejected == row.toxic


def test_learns_language_with_few_labelled_examples(spark):
    rng = random.Random(5)
    # Synthetic data: a second language with only four toxic texts, too few to reach statistical significance.
    rare_rows = [
        (1000 + n, f"{generate_text(rng, 8)} vlorpat, kwazzik vlorpat kwazzik", 1, 0, 1)
        for n in range(4)
    ]
    model = fit_chain(
        spark.createDataFrame(
            [*generate_labelled_rows(300, 6), *rare_rows], LABELLED_SCHEMA
        ),
        ["insult", "toxic"],
    )
    test_df = documents(
        spark, [(1, "w1 kwazzik kwazzik vlorpat w2 vlorpat"), (2, "w1 w2"), (3, "")]
    )
    assert sorted(row.doc_id for row in drop_toxic(test_df, model).collect()) == [2, 3]


def test_later_classifiers_use_earlier_probabilities_as_features(chain):
    assert [len(weights) - len(chain.terms) for weights in chain.weights] == [1, 2, 3]
    assert (chain.weights[-1][-2:] > 0).all()


def test_later_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []

    def spy_fit(features, labels, train_mask, penalty):
        fit_calls.append(
            (features, train_mask, original_fit(features, labels, train_mask, penalty))
        )
        return fit_calls[-1][2]

    original_fit = toxicity.fit_logistic
    monkeypatch.setattr(toxicity, "fit_logistic", spy_fit)
    fit_chain(
        spark.createDataFrame(list(generate_labelled_rows(300, 3)), LABELLED_SCHEMA),
        ["insult", "toxic"],
        max_rows=200,
        folds=3,
    )
    input_probs = fit_calls[-1][0].dense[:, 1]
    assert len(input_probs) == 200
    for features, train_mask, weights in fit_calls[:3]:
        np.testing.assert_allclose(
            input_probs[~train_mask],
            toxicity.predict_probabilities(features, weights)[~train_mask],
        )


def test_classifier_chain_matches_reference_fit(spark, monkeypatch):
    def fit_newton(matrix, labels):
        weights = np.zeros(matrix.shape[1])
        for _ in range(30):
            probs = 1 / (1 + np.exp(-matrix @ weights))
            hessian = matrix.T * (probs * (1 - probs)) @ matrix + np.eye(len(weights))
            weights -= np.linalg.solve(hessian, matrix.T @ (probs - labels) + weights)
        return weights

    fit_calls = []
    original_fit = toxicity.fit_logistic
    monkeypatch.setattr(
        toxicity,
        "fit_logistic",
        lambda *args: fit_calls.append(args) or original_fit(*args),
    )
    model = fit_chain(
        spark.createDataFrame(list(generate_labelled_rows(300, 7)), LABELLED_SCHEMA),
        [*KEYWORDS_BY_LABEL, "toxic"],
        folds=3,
    )
    features = fit_calls[0][0]
    counts = np.zeros((300, features.width))
    counts[features.rows, features.columns] = features.values
    x_train = x_predict = np.hstack([counts, features.dense])
    for label_idx in range(3):
        out_of_fold = np.zeros(300)
        for _, labels, train_mask, _ in fit_calls[4 * label_idx : 4 * label_idx + 3]:
            out_of_fold[~train_mask] = 1 / (
                1
                + np.exp(
                    -x_train[~train_mask]
                    @ fit_newton(x_train[train_mask], labels[train_mask])
                )
            )
        x_predict = np.column_stack(
            [x_predict, 1 / (1 + np.exp(-x_predict @ fit_newton(x_train, labels)))]
        )
        x_train = np.column_stack([x_train, out_of_fold])
    np.testing.assert_allclose(model.predict(features), x_predict[:, -3:], atol=0.01)


def test_derived_categories_have_positives_in_every_language(spark):
    data_dir = get_data_dir("sf0.1")
    scored_df = rate_toxicity(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    )
    positive_counts = (
        F.count_if(F.col(f"p_{name}") > 0.5) for name in toxicity.DERIVED_CATEGORIES
    )
    actual = (
        scored_df.filter("rejected")
        .groupBy("lang")
        .agg(F.count("*"), *positive_counts)
        .collect()
    )
    assert len(actual) == 4 and all(
        0 < count < num_rejected
        for _, num_rejected, *counts in actual
        for count in counts
    )


def test_probability_equal_to_threshold_is_not_rejected(spark, chain):
    df = documents(spark, [(1, "snarf")])
    prob = classify(df, chain).first().toxicity.toxic
    for threshold, expected_count in ((prob, 1), (np.nextafter(prob, 0), 0)):
        assert (
            drop_toxic(df, replace(chain, thresholds=(1, 1, threshold))).count()
            == expected_count
        )


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, chain):
    long_row = (50, generate_text(random.Random(4), 60_000) + " snarf,grobble")
    actual = drop_toxic(
        documents(spark, [*make_edge_case_rows(), long_row], ("toxicity", "_toxicity")),
        chain,
    ).collect()
    assert sorted(map(str, map(tuple, actual))) == sorted(
        str((*row, "extra", "extra")) for row in make_edge_case_rows()
    )


def test_chain_fitted_on_empty_input_rejects_nothing(spark):
    untrained_model = fit_chain(
        spark.createDataFrame([], LABELLED_SCHEMA), ["insult", "toxic"]
    )
    assert (
        drop_toxic(documents(spark, [(1, "snarf"), (2, None)]), untrained_model).count()
        == 2
    )
    assert classify(documents(spark, []), untrained_model).count() == 0


def test_predicts_labels_outside_training_sample(spark):
    data_dir = get_data_dir("sf0.1")
    corpus_df, labels_df = (
        spark.read.parquet(f"{data_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    train_df = labelled_sample(corpus_df, labels_df.select("doc_id", "toxic"), 2500)
    test_df = corpus_df.join(labels_df, "doc_id").join(train_df, "text", "anti")
    scored_df = classify(test_df, fit_toxicity(spark, data_dir, max_rows=2500))
    rejection_rates = dict(
        scored_df.groupBy("toxic")
        .agg(F.avg(F.col("toxicity.rejected").cast("int")))
        .collect()
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.01, rejection_rates
