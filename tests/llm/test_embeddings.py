import numpy as np
import pytest
from pyspark.sql import functions as F

from ringload.llm import forest, neighbours, queries
from ringload.llm.forest import link_near_duplicates
from ringload.llm.neighbours import NeighbourGraph, build_graph, recall, search
from tests.llm.samples import reference_connected_components
from tests.llm.test_frames import list_staging_dirs
from tests.support import get_data_dir, input_rows

EMBEDDING_DIM = 24
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0] * EMBEDDING_DIM,
    *(
        [value] + [1.0] * (EMBEDDING_DIM - 1)
        for value in (None, float("nan"), float("inf"))
    ),
]


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    return df.withColumns(
        {name: F.lit("extra") for name in ("id", "node", "vector", "score", "group")}
    )


def test_near_duplicate_links_match_brute_force(spark, many_tasks):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((300, EMBEDDING_DIM))
    small_clusters = centres[rng.integers(300, size=700)] + 0.14 * rng.standard_normal(
        (700, EMBEDDING_DIM)
    )
    dense_cluster = centres[0] + 0.1 * rng.standard_normal((150, EMBEDDING_DIM))
    vectors = np.vstack(
        [
            small_clusters * rng.uniform(0.1, 1e20, (700, 1)),
            dense_cluster,
            np.tile(centres[1], (50, 1)),
        ]
    ).astype(np.float32)
    labels = rng.integers(2, size=len(vectors))
    ids = rng.permutation(len(vectors)) * 2**33 - 2**40
    rows = list(zip(ids.tolist(), vectors.tolist(), labels.tolist()))
    singletons = [
        *((n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS, 1)),
        (10, rows[0][1], None),
        (11, rows[0][1], None),
        (12, [1.0], 0),
    ]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(ids), dtype=bool)
    )
    roots = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    expected = [
        (i, n, roots[i], roots[i] == i)
        for i, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    ]

    df = embeddings(
        spark,
        [*rows, *singletons, rows[0], (rows[1][0], None, 0), (None, rows[0][1], 0)],
    )
    result_df = link_near_duplicates(df, group_col="label", leaf_size=32, tile_rows=40)

    assert sorted(map(tuple, result_df.collect())) == sorted(
        expected + [(i, 0, i, True) for i, _, _ in singletons]
    )


def test_dense_cluster_uses_single_leaf_and_keeps_all_links(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_compare = forest._compare
    max_leaf_counts = []

    def count_leaves_and_compare(assignments_df, *args):
        max_leaf_counts.append(
            assignments_df.filter("node < 20000")
            .agg(F.max(F.size("leaves")))
            .first()[0]
        )
        return original_compare(assignments_df, *args)

    # Only some pairs in the dense cluster are linked, and outliers extend from it into the region the trees partition.
    noise_scale = np.r_[np.full(20_000, 0.03), np.linspace(0.03, 0.15, 300)][:, None]
    vectors = (
        np.full(EMBEDDING_DIM, EMBEDDING_DIM**-0.5)
        + noise_scale * rng.standard_normal((len(noise_scale), EMBEDDING_DIM))
    ).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    expected = np.concatenate(
        [
            (chunk @ unit_vectors.T >= 0.98).sum(axis=1) - 1
            for chunk in np.array_split(unit_vectors, 20)
        ]
    )
    monkeypatch.setattr(forest, "_compare", count_leaves_and_compare)
    result_df = link_near_duplicates(
        embeddings(spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())])
    )
    assert (
        max_leaf_counts == [1]
        and [row.n_links for row in result_df.orderBy("vec_id").collect()]
        == expected.tolist()
    )


def test_corpus_queries_match_brute_force(spark):
    data_dir = get_data_dir("sf0.1")
    rows = sorted(input_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    ids, vectors, labels = (
        np.array([row[name] for row in rows])
        for name in ("vec_id", "embedding", "label")
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected_link_counts = (
        (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    ).sum(axis=1) - 1
    linked_rows = (
        queries.link_close_embeddings(spark, data_dir).orderBy("vec_id").collect()
    )
    assert [row.n_links for row in linked_rows] == expected_link_counts.tolist()

    scores = np.where(np.eye(len(ids), dtype=bool), -np.inf, vectors @ vectors.T)
    expected = {
        (ids[n], neighbour_id)
        for n in np.flatnonzero(ids % 20 == 0)
        for neighbour_id in ids[np.argsort(-scores[n])[:20]]
    }
    actual = {
        (row.query_id, row.vec_id)
        for row in queries.find_nearest_embeddings(spark, data_dir).collect()
    }
    assert (
        len(actual) == len(expected)
        and len(actual & expected) >= 0.99 * len(expected)
        and not list_staging_dirs(spark)
    )


def test_search_returns_top_k_by_inner_product(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_SEED_GROUP_NODES", 40)
    rng = np.random.default_rng(2)
    vectors = (
        rng.standard_normal((2500, EMBEDDING_DIM)) * rng.uniform(0.7, 1.3, (2500, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    df = embeddings(
        spark, [(n - 1000, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    scores = vectors.astype(float) @ vectors.astype(float).T

    graph = build_graph(df, degree=12)
    result_df = search(graph, df.filter("vec_id % 20 = 0"), k=10, beam=60)

    hits = []
    for query_id, top_k in (
        result_df.groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))))
        .collect()
    ):
        query_scores = scores[query_id + 1000]
        assert [row.rank for row in top_k] == list(range(1, 11)) and query_id not in {
            row.vec_id for row in top_k
        }
        assert [row.score for row in top_k] == pytest.approx(
            [query_scores[row.vec_id + 1000] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        hits += [
            row.score >= np.sort(np.delete(query_scores, query_id + 1000))[-10] - 1e-9
            for row in top_k
        ]
    assert len(hits) == 1250 and np.mean(hits) >= 0.95
    assert recall(graph, result_df, k=10) == pytest.approx(np.mean(hits))


def test_slow_query_continues_after_others_converge(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_ENTRIES_PER_QUERY", 0)
    original_scored = neighbours._scored
    active_counts = []
    monkeypatch.setattr(
        neighbours,
        "_scored",
        lambda *args: active_counts.append(args[0].count()) or original_scored(*args),
    )
    path_nodes = [(n, [1.0 + n, 0.0], [min(n + 1, 4)]) for n in range(5)]
    isolated_nodes = [(n, [0.0, float(n)], [n]) for n in range(100, 400)]
    nodes_df = spark.createDataFrame(
        path_nodes + isolated_nodes,
        "node long, vector array<float>, neighbours array<long>",
    )
    graph = NeighbourGraph(
        nodes_df,
        nodes_df.selectExpr("node as id", "node"),
        len(path_nodes + isolated_nodes),
        degree=1,
    )
    result_df = search(
        graph,
        nodes_df.filter("node = 0 or node >= 100"),
        k=1,
        id_col="node",
        vector_col="vector",
    )
    assert [tuple(row) for row in result_df.collect()] == [(0, 1, 4, 5.0)]
    assert active_counts == [301, 301, 1, 1, 1, 1]


def test_search_widens_beam_until_min_recall_is_reached(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_GROUP_REQUESTS", 7)
    monkeypatch.setattr(neighbours, "_BROADCAST_NODES", 0)
    vectors = np.random.default_rng(4).standard_normal((150, EMBEDDING_DIM))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    graph, recalls = build_graph(df, degree=3), []
    monkeypatch.setattr(
        neighbours, "recall", lambda *args: recalls.append(recall(*args)) or recalls[-1]
    )
    search(graph, df.filter("vec_id < 30"), k=12, beam=13, min_recall=0.95)
    assert recalls[0] < 0.95 <= recalls[-1]


def test_build_graph_iterates_until_edges_converge(spark, monkeypatch):
    changed_fractions = [1.0] * 8 + [0.0]
    monkeypatch.setattr(neighbours, "_share", lambda *_: changed_fractions.pop(0))
    build_graph(embeddings(spark, [(n, [1.0, float(n)], 0) for n in range(3)]))
    assert not changed_fractions


def test_search_handles_small_input_ties_and_invalid_vectors(spark):
    a = [1.0] + [0.0] * (EMBEDDING_DIM - 1)
    b = [0.0] * (EMBEDDING_DIM - 1) + [-2.0]
    rows = [
        (20, a, 0),
        (30, a, 0),
        (30, a, 0),
        (25, b, None),
        (21, [-1.0, *a[1:]], 0),
        (None, a, 0),
        (40, [1.0], 0),
    ]
    df = embeddings(
        spark, rows + [(n, vector, 0) for n, vector in enumerate(INVALID_EMBEDDINGS)]
    )
    actual = search(build_graph(df), df.filter("vec_id not in (21, 30)")).collect()
    # The short vector is treated as zero-padded, so it equals `a`.
    expected = {
        20: [(30, 1.0), (40, 1.0), (25, 0.0), (21, -1.0)],
        25: [(20, 0.0), (21, 0.0), (30, 0.0), (40, 0.0)],
        40: [(20, 1.0), (30, 1.0), (25, 0.0), (21, -1.0)],
    }
    assert sorted(map(tuple, actual)) == [
        (q, rank, *hit) for q in expected for rank, hit in enumerate(expected[q], 1)
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0], 0)]])
def test_empty_or_single_row_input_has_no_neighbours(spark, rows):
    df = embeddings(spark, rows)
    assert search(build_graph(df), df).count() == 0
    assert [tuple(row) for row in link_near_duplicates(df).collect()] == [
        (0, 0, 0, True)
    ] * len(rows)


def test_edges_are_stored_in_batches_and_split_blocks_match_brute_force(
    spark, monkeypatch
):
    vectors = np.random.default_rng(5).standard_normal((400, EMBEDDING_DIM))
    df = embeddings(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors.tolist())]
    )
    original_share = neighbours._share
    edge_row_counts = []
    monkeypatch.setattr(
        neighbours,
        "_share",
        lambda edges_df, flag: edge_row_counts.append(edges_df.count())
        or original_share(edges_df, flag),
    )
    monkeypatch.setattr(neighbours, "_BLOCK_NODES", 150)
    monkeypatch.setattr(neighbours, "_SEED_GROUP_NODES", 50)
    graph = build_graph(df, degree=16)
    assert max(edge_row_counts) < len(vectors)

    small_limits = {
        "_SEARCH_BLOCK_NODES": 1000,
        "_BLOCK_LINKS": 2000,
        "_GROUP_REQUESTS": 15,
        "_PILOT_FROM": 0,
    }
    for name, value in small_limits.items():
        monkeypatch.setattr(neighbours, name, value)
    result_df = search(graph, df.filter("vec_id < 20"), k=3, beam=100, min_recall=0.9)
    stored_vectors = vectors.astype(np.float32).astype(float)
    scores = np.where(
        np.eye(len(stored_vectors), dtype=bool),
        -np.inf,
        stored_vectors @ stored_vectors.T,
    )
    expected = [
        (n, rank, neighbour_id)
        for n in range(20)
        for rank, neighbour_id in enumerate(np.argsort(-scores[n])[:3], 1)
    ]
    assert sorted(row[:3] for row in result_df.collect()) == expected
