"""Test product quantization against a reference k-means implementation. All vectors are synthetic."""

import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ringload.llm import queries
from ringload.llm.ball_trees import (
    Codebook,
    build_tree,
    entry_totals,
    assign_nearest_entries,
    nearest_entries,
)
from ringload.llm.product_codes import compress_vectors
from tests.llm.test_frames import list_staging_dirs
from tests.support import get_data_dir, input_rows, collect_sorted_tuples

SCHEMA = "vec_id long, embedding array<double>"


def reference_nearest_centroids(points, centroids):
    sq_dists = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    return sq_dists.argmin(axis=1), sq_dists.min(axis=1)


def reference_product_quantize(vectors, num_subspaces, num_centroids, num_iterations=4):
    """Return the codes, squared errors and codebooks for equal-length vectors sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for points in np.split(
        np.floor(1024 * np.array(vectors)).astype(np.int64), num_subspaces, axis=1
    ):
        codebook = points[:num_centroids].copy()
        for _ in range(num_iterations):
            nearest, _ = reference_nearest_centroids(points, codebook)
            for cluster_id in set(nearest):
                codebook[cluster_id] = (
                    points[nearest == cluster_id].sum(axis=0)
                    // (nearest == cluster_id).sum()
                )
        nearest, sq_dists = reference_nearest_centroids(points, codebook)
        codes = [*codes, nearest]
        errors = errors + sq_dists
        codebooks = [*codebooks, codebook]
    return np.column_stack(codes).tolist(), errors.tolist(), np.array(codebooks)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(1, 200),
    st.sampled_from([1, 2, 5]),
    st.sampled_from([1, 4, 1000, 2**28]),
    st.integers(0, 10**6),
)
def test_ball_tree_matches_brute_force_with_ties_and_duplicates(
    num_points, dim, bound, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-bound, bound + 1, (num_rows, dim)) + seed
        for num_rows in (num_points, 12)
    )
    tree, (nearest, sq_dists) = build_tree(
        points, leaf_size=1 + seed % 8
    ), reference_nearest_centroids(points, centroids)
    assert np.array_equal(
        nearest_entries(tree, Codebook(centroids)), (nearest, sq_dists)
    )
    counts, sums = entry_totals(tree, Codebook(centroids))
    assert counts.tolist() == np.bincount(nearest, minlength=12).tolist()
    assert sums.tolist() == [
        points[nearest == cluster_id].sum(axis=0).tolist() for cluster_id in range(12)
    ]


def test_tree_nodes_partition_points_and_cache_sum_and_radius():
    points = np.random.default_rng(0).integers(-500, 500, (1000, 3))
    tree = build_tree(points, leaf_size=16)
    assert np.array_equal(tree.points, points[tree.rows]) and sorted(tree.rows) == list(
        range(1000)
    )
    for node, (left, right) in enumerate(tree.children):
        node_points = tree.points[tree.places(node)]
        assert np.array_equal(tree.sums[node], node_points.sum(axis=0))
        assert tree.radius[node] == pytest.approx(
            np.linalg.norm(node_points - node_points.mean(axis=0), axis=1).max()
        )
        if left < 0:
            assert len(node_points) <= 16
        else:
            assert np.array_equal(
                node_points,
                np.r_[tree.points[tree.places(left)], tree.points[tree.places(right)]],
            )


def test_clusters_and_duplicates_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-1000, 1000, (20, 16))
    points = np.r_[
        np.repeat(centroids, 200, axis=0) + rng.integers(-20, 20, (4000, 16)),
        centroids[[0] * 2000],
    ]
    assignments = list(
        assign_nearest_entries(
            build_tree(points, leaf_size=16), Codebook(np.r_[centroids, centroids])
        )
    )
    assert len(assignments) == 20 and all(
        len(nearest) == 1 and nearest[0] < 20 for _, nearest in assignments
    )


@pytest.mark.parametrize("sizes", [{}, {"leaf_size": 3, "block_values": 100}])
def test_edge_case_rows_match_reference_k_means(spark, sizes):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 3, (500, 6))) / 1024
    vectors[3:170] = vectors[3]
    rows = [
        *zip(range(-250, 250), vectors.tolist()),
        (300, [0.0] * 6),
        (301, [-0.0004, 0.5]),
        (302, []),
    ]
    rows = [rows[0], *rows, (None, [1.0] * 5)]
    invalid_rows = [
        (-999, None),
        *((-998, [1.0] * 8 + [value]) for value in (None, math.nan, -math.inf)),
    ]
    extra_cols = dict.fromkeys(
        ["code", "error", "member", "vector", "a.b"], F.lit("extra")
    )
    embeddings_df = spark.createDataFrame(
        [*invalid_rows, *rows[::-1]], SCHEMA
    ).withColumns(extra_cols)

    result = compress_vectors(
        embeddings_df, parts=4, entries=200, carried=["code", "a.b"], **sizes
    )
    codes, errors, codebooks = reference_product_quantize(
        [vector + [0.0] * (8 - len(vector)) for _, vector in rows], 4, 200
    )
    assert np.array_equal(result.codebooks, codebooks) and not list_staging_dirs(spark)
    expected = (
        (row[0], *code, error, "extra", "extra")
        for row, code, error in zip(rows, codes, errors)
    )
    assert Counter(
        (r.vec_id, *r.code, r.error, *r.carried) for r in result.codes.collect()
    ) == Counter(expected)


def test_small_input_is_used_as_codebook_and_round_trips(spark):
    rows = [(7, [0.5, -1.0, 0.25, 3.0]), (2, [1.0, 2.0, -0.1, 0.0])]
    result = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert result.codebooks.shape == (2, 2, 2) and collect_sorted_tuples(
        result.codes
    ) == [(2, [0, 0], 0), (7, [1, 1], 0)]
    decoded = dict(
        result.codes.select("vec_id", result.decoded(F.col("code"))).collect()
    )
    assert all(
        decoded[vec_id] == pytest.approx(vector, abs=0.5 / 1024)
        for vec_id, vector in rows
    )


def test_empty_input_returns_empty_codebooks(spark):
    result = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert result.codes.collect() == [] and result.codebooks.size == 0


def test_corpus_query_matches_reference_k_means_with_null_labels(spark, tmp_path):
    rows = sorted(
        input_rows(get_data_dir("sf0.1"), "embeddings"), key=lambda row: row["vec_id"]
    )
    rows = [row | {"label": None} if row["vec_id"] % 9 == 0 else row for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "embeddings.parquet")
    codes, errors, codebooks = reference_product_quantize(
        [row["embedding"] for row in rows], 4, 256
    )
    digest = hashlib.sha256(
        ",".join(str(value) for value in codebooks.flat).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row["label"]] += error
    assert collect_sorted_tuples(queries.compress_embeddings(spark, str(tmp_path))) == [
        (row["vec_id"], bytes(code).hex(), error, error_by_label[row["label"]], digest)
        for row, code, error in zip(rows, codes, errors)
    ]
