"""Tests for item similarity, user fold-in, feeds and ranking metrics. All vectors and ratings are synthetic."""

import math

import numpy as np
import pytest
from ringload.models import similar
from ringload.models.feeds import build_feeds
from ringload.models.ranking import compute_ranking_metrics
from ringload.sources.local import create_local_dataframe
from tests.support import collect_dicts, get_physical_plan, collect_sorted_tuples


def _assert_most_similar(rows, k):
    item_ids = [row["item_id"] for row in rows]
    vectors = np.array([row["factors"] for row in rows])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)
    index_by_id = {item_id: i for i, item_id in enumerate(item_ids)}
    for i, row in enumerate(rows):
        similarities = unit_vectors @ unit_vectors[i]
        top_k = np.sort(np.delete(similarities, i))[::-1][:k]
        assert len({row["item_id"], *row["similar_ids"]}) == len(top_k) + 1
        assert row["similarities"] == sorted(row["similarities"], reverse=True)
        assert np.allclose(row["similarities"], top_k, rtol=0, atol=1e-5)
        assert np.allclose(
            similarities[[index_by_id[item_id] for item_id in row["similar_ids"]]],
            top_k,
            rtol=0,
            atol=1e-5,
        )


@pytest.mark.parametrize("count", [1, 4, 1500])
def test_similar_items_match_brute_force_with_duplicate_and_zero_vectors(spark, count):
    vectors = np.random.default_rng(count).normal(size=(count, 4))
    vectors[count // 2 :: 2] = vectors[0] * 3
    vectors[1::150] = 0
    items_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "item_id long, factors array<float>"
    )
    results = collect_dicts(similar.similar_items(items_df, length=5, cell_items=40))
    assert len(results) == count
    _assert_most_similar(results, 5)


def test_items_are_replicated_only_to_nearby_tiles(spark):
    rng = np.random.default_rng(0)
    items = create_local_dataframe(
        spark, zip(rng.normal(size=(400, 3)).tolist()), "factors array<float>"
    ).toArrow()
    centroids = similar._normalize(items["factors"])
    queries = items.append_column("tile", [np.arange(400)]).append_column(
        "bar", [np.full(400, 0.995)]
    )
    assert (
        sum(
            map(
                len,
                similar._replicate_to_candidate_tiles(
                    queries.to_batches(), centroids, np.arange(400)
                ),
            )
        )
        < 400 * 10
    )


def test_feeds_exclude_any_number_of_rated_or_already_recommended_items(
    spark, many_tasks
):
    catalog_df = create_local_dataframe(
        spark,
        [(item_id, f"t{item_id}") for item_id in range(100)],
        "item_id long, title string",
    )
    # User 1 has rated all but two items, so the rated items tie on popularity, except 99, which ranks first.
    ratings = [
        *((1, item_id) for item_id in range(100) if item_id not in (40, 70)),
        (2, 99),
        (2, 99),
        (2, 1000),
    ]
    scores = [
        (2, 99, 9.0),
        (2, 1000, 9.0),
        (2, 0, 1.0),
        (2, 0, 2.0),
        (2, 5, 2.0),
        (1, 70, 0.0),
    ]
    feeds_df = build_feeds(
        create_local_dataframe(spark, [(1,), (2,), (3,), (3,)], "user_id long"),
        create_local_dataframe(
            spark, scores, "user_id long, item_id long, score float"
        ),
        create_local_dataframe(spark, ratings, "user_id long, item_id long"),
        catalog_df,
        length=4,
    )
    assert "CartesianProduct" not in get_physical_plan(
        feeds_df
    ) and "NestedLoop" not in get_physical_plan(feeds_df)
    expected_feeds = {
        1: [(70, 0.0), (40, None)],
        2: [(0, 2.0), (5, 2.0), (1, None), (2, None)],
        3: [(99, None), (0, None), (1, None), (2, None)],
    }
    assert collect_sorted_tuples(feeds_df) == [
        (
            user_id,
            rank,
            item_id,
            "popular" if score is None else "model",
            score,
            f"t{item_id}",
        )
        for user_id, items in expected_feeds.items()
        for rank, (item_id, score) in enumerate(items, 1)
    ]


def test_ranking_metrics_count_only_likes_after_latest_scoring_time(spark, many_tasks):
    scores = [
        ("a", 1, 10, 0.1, 5),
        ("a", 1, 10, 0.9, 3),
        ("a", 1, 12, 0.5, 3),
        ("a", 1, 11, 0.5, 3),
    ]
    scores += [("b", 1, 10, 0.1, 4), ("c", 1, 10, 0.1, 9), ("a", 2, 10, 0.1, 0)]
    likes = [(1, 10, 5), (1, 11, 6), (1, 11, 2), (1, 12, 7), (1, 99, 9), (3, 10, 9)]
    metrics_df = compute_ranking_metrics(
        create_local_dataframe(
            spark,
            scores,
            "run string, user_id long, item_id long, score double, scored_at long",
        ),
        create_local_dataframe(
            spark, likes, "user_id long, item_id long, liked_at long"
        ),
        ["run", "user_id"],
        depth=2,
    )
    rank_2_discount = 1 / math.log2(3)
    assert collect_sorted_tuples(metrics_df) == [
        (
            "a",
            1,
            3,
            0.5,
            pytest.approx(1 / 3),
            pytest.approx(rank_2_discount / (1 + rank_2_discount)),
        ),
        ("a", 2, 0, None, None, None),
        ("b", 1, 4, 0.5, 0.25, pytest.approx(1 / (1 + rank_2_discount))),
        ("c", 1, 0, None, None, None),
    ]
