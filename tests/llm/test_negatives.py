"""Test hard negative mining against a brute-force reference. All vectors are synthetic."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ringload.llm import bit_codes, queries
from ringload.llm.negatives import mine_hard_negatives
from tests.llm.test_frames import list_staging_dirs
from tests.support import get_data_dir, input_rows, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_negatives(rows, anchor_ids):
    valid_by_id = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and math.isfinite(x) for x in vector
        ):
            valid_by_id[vec_id] = min(
                valid_by_id.get(vec_id, (vector, label)), (vector, label)
            )
    valid_by_id = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, (vector, label) in valid_by_id.items()
    }
    triplets = []
    for anchor_id in valid_by_id.keys() & anchor_ids:
        query, anchor_label = valid_by_id[anchor_id]
        ranked = sorted(
            (-math.sumprod(query, vector), vec_id, label == anchor_label)
            for vec_id, (vector, label) in valid_by_id.items()
            if vec_id != anchor_id and len(vector) == len(query)
        )
        for positive_id, positive_score in [
            (vec_id, -score) for score, vec_id, same_label in ranked if same_label
        ][:5]:
            negatives = [
                (i, -score)
                for score, i, same_label in ranked
                if not same_label
                and 80 * positive_score <= -100 * score <= 100 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, i, positive_score, score)
                for rank, (i, score) in enumerate(negatives[:5], 1)
            ]
    return sorted(triplets)


@settings(max_examples=150, deadline=None)
@given(
    st.sampled_from([1, 2, 3, 64, 65, 130]),
    st.sampled_from([1, 3, 256, 10**7]),
    st.integers(0, 10**6),
)
def test_score_bounds_contain_exact_scores(dim, max_value, seed):
    vectors = np.random.default_rng(seed).integers(-max_value, max_value + 1, (50, dim))
    vectors[1], vectors[2] = 0, -vectors[0]
    rotation = bit_codes.random_rotation(dim, seed)
    codes = bit_codes.encode(vectors, rotation)
    assert codes.bits.shape == (50, -(-dim // 64))
    for query in vectors[:4]:
        lower, upper = bit_codes.compute_score_bounds(query, codes, rotation)
        assert (lower <= vectors @ query).all() and (vectors @ query <= upper).all()


def test_rerank_prunes_most_candidates_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(0, 100, (50, 64)), 200, axis=0) + rng.normal(
        0, 20, (10_000, 64)
    )
    vectors = vectors.astype(np.int64)
    rotation = bit_codes.random_rotation(64, 0)
    all_indices = np.arange(10_000)
    bounds = bit_codes.compute_score_bounds(
        vectors[0], bit_codes.encode(vectors, rotation), rotation
    )
    unbounded_band = np.array([[-(2**62), 2**62]])
    scored_indices, scores = bit_codes.rerank_candidates(
        vectors[0], unbounded_band, 5, vectors, all_indices, bounds
    )
    assert (
        len(scored_indices) < 2000
        and sorted(scores)[-5:] == sorted(vectors @ vectors[0])[-5:]
    )


@pytest.mark.parametrize(
    "blocks", [{}, {"block_rows": 150, "block_anchors": 9, "seed": 5}]
)
def test_edge_cases_ties_and_skewed_label_match_brute_force(spark, many_tasks, blocks):
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 0.5, (4, 6))
    # Round the components coarsely to produce many tied scores.
    vectors = (
        np.round(4 * (centres[rng.integers(0, 4, 600)] + rng.normal(0, 0.2, (600, 6))))
        / 4
    )
    vectors[:200] = vectors[0]
    labels = rng.choice(["hot", "hot", "hot", "b", "c", ""], 600).tolist()
    rows = [*zip(range(-300, 300), vectors.tolist(), labels)]
    rows += [
        rows[400],
        (rows[410][0], [-9.0] * 6, "b"),
        (None, rows[0][1], "b"),
        (1000, None, "b"),
        (1010, rows[0][1], None),
        *(
            (1020 + offset, [1.0] * 5 + [value], "b")
            for offset, value in enumerate([None, math.nan, math.inf])
        ),
        (1030, [0.0] * 6, "c"),
        (1040, [1.0] * 6, "alone"),
        (1050, [1.0] * 6, "opposed"),
        (1051, [-1.0] * 6, "opposed"),
        # Vectors of other dimensions, including scores on both boundaries of the score band and just outside it.
        *(
            (1060 + n, [x / 256], label)
            for n, (x, label) in enumerate(zip([1, 100, 101, 100, 80, 79], "aabbbb"))
        ),
        *((1070 + n, [], label) for n, label in enumerate("aab")),
        (2**63 - 8, [1e6] * 6, "b"),
    ]
    conflicting_cols = dict.fromkeys(
        ["id", "vector", "score", "bands", "pool", "bits"], F.lit("extra")
    )
    embeddings_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_cols)
    actual = collect_sorted_tuples(
        mine_hard_negatives(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), **blocks
        )
    )
    assert actual == brute_force_negatives(
        rows, {row[0] for row in rows if row[0] is not None and row[0] % 10 == 0}
    )
    assert [row[3] for row in actual if row[0] == 1060] == [1063, 1064]
    assert {1030, 1070} <= {row[0] for row in actual} and not list_staging_dirs(spark)


def test_empty_input_or_empty_anchors_returns_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], "a")], SCHEMA)
    assert (
        mine_hard_negatives(df.limit(0), df).isEmpty()
        and mine_hard_negatives(df, df.limit(0)).isEmpty()
    )


def test_rejects_scores_that_overflow_int64(spark):
    overflow_df = spark.createDataFrame([(1, [1e30], "a")], SCHEMA)
    with pytest.raises(PythonException, match="too long for 64-bit"):
        mine_hard_negatives(overflow_df, overflow_df)


def test_corpus_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.1")
    rows = [tuple(row.values()) for row in input_rows(data_dir, "embeddings")]
    result_df = queries.mine_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
    ]
    assert (
        collect_sorted_tuples(result_df)
        == brute_force_negatives(rows, {row[0] for row in rows if row[0] % 100 == 0})
        != []
    )
