"""G-test feature selection for linear models, with the threshold chosen by cross-validation."""

import numpy as np

from ringload.llm.linear import Features, fit_logistic, predict_probabilities

# Strictest first. About 1 in 15,000 terms exceeds the first threshold by chance; the last keeps every term.
_G_STATISTIC_THRESHOLDS = (16.0, 8.0, 4.0, 0.0)


def select_features(
    features: Features, labels: list[np.ndarray], fold_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Return a mask of the sparse columns that meet the threshold with the best out-of-fold F1 on ``labels[-1]``.

    A strict threshold filters out noise, but with few labels it can leave positive rows without any terms. Each fold
    is predicted using features selected on the other folds. Ties go to the strictest threshold.
    """
    out_of_fold_probs = np.zeros((len(_G_STATISTIC_THRESHOLDS), len(fold_ids)))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        g_statistics = _max_g_statistic(features, labels, ~held_out)
        for probs, threshold in zip(out_of_fold_probs, _G_STATISTIC_THRESHOLDS):
            selected = features.only(g_statistics >= threshold)
            probs[held_out] = predict_probabilities(
                selected, fit_logistic(selected, labels[-1], ~held_out, penalty)
            )[held_out]
    threshold = _G_STATISTIC_THRESHOLDS[
        np.argmax([_best_f1(probs, labels[-1]) for probs in out_of_fold_probs])
    ]
    return _max_g_statistic(features, labels, np.ones(len(fold_ids), bool)) >= threshold


def _max_g_statistic(
    features: Features, labels: list[np.ndarray], row_mask: np.ndarray
) -> np.ndarray:
    """Return each column's maximum G statistic across positively associated labels, using the rows in ``row_mask``."""
    max_statistic = np.zeros(features.width)
    row_counts = np.bincount(features.columns, row_mask[features.rows], features.width)
    for label in labels:
        base_rate = label @ row_mask / max(row_mask.sum(), 1)
        positives = np.bincount(
            features.columns, (label * row_mask)[features.rows], features.width
        )
        cells = (
            (positives, row_counts * base_rate),
            (row_counts - positives, row_counts * (1 - base_rate)),
        )
        statistic = sum(
            2 * observed * np.log(observed.clip(1) / expected.clip(1e-300))
            for observed, expected in cells
        )
        max_statistic = np.maximum(
            max_statistic, np.where(positives > row_counts * base_rate, statistic, 0)
        )
    return max_statistic


def _best_f1(probs: np.ndarray, labels: np.ndarray) -> float:
    _, ranks = np.unique(-probs, return_inverse=True)
    true_positives = np.cumsum(np.bincount(ranks, labels))
    predicted_positives = np.cumsum(np.bincount(ranks))
    return float(
        (2 * true_positives / (predicted_positives + labels.sum())).max(initial=0)
    )
