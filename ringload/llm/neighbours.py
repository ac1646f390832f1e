"""Approximate nearest neighbours by inner product: NN-descent (Dong et al., 2011) and greedy graph search."""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from ringload.llm import graph_kernels as kernels
from ringload.llm.arrays import to_list_array, to_padded_matrix, group_indices_by_key
from ringload.llm.frames import Workspace, keep
from ringload.llm.parcels import (
    MESSAGE_SCHEMA,
    map_batches,
    map_blocks,
    filter_by_kind,
    unpack_messages,
    packed,
    pack_messages,
    unpacked,
)
from ringload.llm.vectors import group_duplicates, deduplicate_by_id
from ringload.operators.lookup import join_lookup_tables

# Nodes are hash-partitioned into blocks of about this size. Task memory is bounded by this times the degree.
_BLOCK_NODES = 16_384
# A search needs only a block's own vectors, so its blocks can be larger.
_SEARCH_BLOCK_NODES = 65_536
# If a block has more incoming edges than this, blocks are replicated and their edges are split across the replicas.
_BLOCK_LINKS = 8_000_000
# Approximate total number of beam entries processed by one task.
_BLOCK_ENTRIES = 2**20
_SEED_GROUP_NODES, _SEED_CUTS = 1024, 12
# Each query starts from a few entry points, selected from a shared pool by its id.
_ENTRY_POOL, _ENTRIES_PER_QUERY = 512, 16
# With more concurrent queries than this, blocks are replicated and the queries are split across the replicas.
_GROUP_REQUESTS = 16_384
# If a step can reach at most this many nodes, its requests are broadcast to avoid shuffling the graph.
_BROADCAST_NODES = 16_000_000
# With more than _PILOT_FROM queries, the beam width is first tuned on the sample used to measure recall.
_PILOT_FROM, _SAMPLE_QUERIES = 8192, 200
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


class _PartitionedGraph(NamedTuple):
    """A graph partitioned for search. Each of ``count`` rows holds one of ``homes`` node partitions and edges into it."""

    rows: DataFrame
    count: int
    homes: int


class NeighbourGraph(NamedTuple):
    """``nodes`` holds each distinct vector with its ``neighbours``; ``members`` maps each ``id`` to its ``node``."""

    nodes: DataFrame
    members: DataFrame
    size: int
    degree: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 32,
    min_change: float = 0.1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> NeighbourGraph:
    """Build a graph linking each valid vector to its top ``degree`` neighbours and up to as many reverse neighbours.

    Each node is initialized with its best neighbours from a few small groups of vectors with similar direction. Each
    iteration joins every node to its forward and reverse neighbours, generates candidate edges between them, and
    keeps the best edges. Iteration stops when the fraction of new edges is zero or below ``min_change``. Each
    iteration is written to the shared folder.

    Duplicate vectors share one node. Rows with a null id are excluded, as are vectors that are null, zero, or contain
    a null or non-finite value. Shorter vectors are treated as zero-padded. Rows are deduplicated by id (see
    :func:`deduplicate_by_id`). Other columns are ignored, and empty input produces an empty graph.
    """
    spark = embeddings.sparkSession
    with Workspace(spark) as workspace:
        rows = workspace.save(
            deduplicate_by_id(embeddings, id_col, vector_col).dropna()
        )
        members = workspace.save(group_duplicates(rows, ["vector"]))
        nodes = members.filter("id = node").select("node", "vector")
        max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
        size, width, scale = nodes.agg(
            F.count("*"), F.max(F.size("vector")), F.max(max_abs)
        ).first()
        blocks = _block_count(nodes, size, _BLOCK_NODES)

        def quantize_batch(batch: pa.Table) -> Iterator[pa.Table]:
            yield _pack_by_node_block(
                "vectors", kernels.quantize_vectors(batch, width, scale), blocks
            )

        def find_seed_edges(group: pa.Table) -> pa.Table:
            knn_edges = kernels.brute_force_knn(
                kernels.quantize_vectors(group, width, scale), degree
            )
            return _pack_by_node_block("proposals", knn_edges, blocks)

        def select_top_edges(block: int, messages: pa.Table) -> Iterator[pa.Table]:
            existing, proposed = (
                unpack_messages(messages, kind, kernels.empty_edge_table())
                for kind in ("edges", "proposals")
            )
            existing = existing.set_column(
                3, "fresh", pa.array(np.zeros(len(existing), bool))
            )
            yield pack_messages(
                "edges",
                kernels.top_k_edges(pa.concat_tables([existing, proposed]), degree),
                block,
            )

        def build_adjacency_lists(_: int, messages: pa.Table) -> Iterator[pa.Table]:
            neighbourhoods = _build_neighbourhoods(messages, degree)
            node_ids, counts = np.unique(
                neighbourhoods["node"].to_numpy(), return_counts=True
            )
            yield pa.table(
                {
                    "node": node_ids,
                    "neighbours": to_list_array(
                        neighbourhoods["neighbour"].to_numpy(), counts
                    ),
                }
            )

        vectors = workspace.save(map_batches(nodes, quantize_batch))
        seed_groups = _assign_seed_groups(nodes, size, width, workspace).repartition(
            blocks * _SEED_CUTS // 4, "group"
        )
        edges = workspace.save(
            map_blocks(
                seed_groups.groupBy("group").applyInArrow(
                    find_seed_edges, MESSAGE_SCHEMA
                ),
                blocks,
                select_top_edges,
            )
        )
        while True:
            candidate_edges = _generate_candidate_edges(edges, vectors, degree, blocks)
            previous_edges, edges = edges, workspace.save(
                map_blocks(edges.union(candidate_edges), blocks, select_top_edges)
            )
            workspace.release(previous_edges)
            change_rate = _share(edges, "fresh")
            if change_rate < min_change or not change_rate:
                break
        adjacency = map_blocks(
            _add_reverse_edges(edges, degree, blocks),
            blocks,
            build_adjacency_lists,
            "node long, neighbours array<long>",
        )
        nodes_with_neighbours = keep(nodes.join(adjacency, "node", "left"))
        return NeighbourGraph(
            nodes_with_neighbours, keep(members.select("id", "node")), size, degree
        )


def _block_count(rows: DataFrame, size: int, block_rows: int) -> int:
    """Return a block count that bounds the block size and uses all cores, unless that would make blocks too small."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(size / block_rows), min(cores, 8 * size // block_rows), 1)


def _assign_seed_groups(
    nodes: DataFrame, size: int, width: int, workspace: Workspace
) -> DataFrame:
    """Return one row per node and seed ``group``. Oversized cells are salted into several groups."""
    num_cells = size // _SEED_GROUP_NODES + 1

    def add_cells(batch: pa.Table) -> Iterator[pa.Table]:
        yield batch.append_column(
            "cells",
            kernels.assign_cells(
                batch, width, num_cells, _SEED_CUTS if num_cells > 1 else 1
            ),
        )

    schema = f"node long, vector {nodes.schema['vector'].dataType.simpleString()}, cells array<long>"
    node_cells = workspace.save(map_batches(nodes, add_cells, schema)).select(
        "node", "vector", F.explode("cells").alias("cell")
    )
    salt_counts = workspace.save(
        node_cells.groupBy("cell").agg(
            F.ceil(F.count("*") / (2 * _SEED_GROUP_NODES)).alias("shares")
        )
    )
    group_id = F.xxhash64("cell", F.pmod(F.xxhash64("node", "cell"), "shares"))
    return join_lookup_tables(node_cells, {"cell": salt_counts}, row_bytes=32).select(
        "node", "vector", group_id.alias("group")
    )


def _hash_to_blocks(ids: pa.ChunkedArray, blocks: int) -> np.ndarray:
    """Map each id to a block using a multiplicative hash."""
    return ids.to_numpy() % _MODULUS * _MULTIPLIER % _MODULUS % blocks


def _pack_by_node_block(kind: str, records: pa.Table, blocks: int) -> pa.Table:
    return pack_messages(kind, records, _hash_to_blocks(records["node"], blocks))


def _share(sent: DataFrame, flag: str) -> float:
    return sent.agg(F.try_divide(F.sum(flag), F.sum("records"))).first()[0] or 0.0


def _add_reverse_edges(edges: DataFrame, degree: int, blocks: int) -> DataFrame:
    """Union the edges with their reverses, which are also capped before the shuffle so hubs do not become hot keys."""

    def reverse_edges(batch: pa.Table) -> Iterator[pa.Table]:
        for payload in batch["data"]:
            reversed_edges = unpacked(payload).rename_columns(
                ["neighbour", "node", "score", "fresh"]
            )
            yield _pack_by_node_block(
                "reverse",
                kernels.top_k_edges(reversed_edges.select([1, 0, 2, 3]), degree),
                blocks,
            )

    return edges.union(map_batches(edges, reverse_edges))


def _build_neighbourhoods(messages: pa.Table, degree: int) -> pa.Table:
    return kernels.build_neighbourhoods(
        *(
            unpack_messages(messages, kind, kernels.empty_edge_table())
            for kind in ("edges", "reverse")
        ),
        degree,
    )


def _generate_candidate_edges(
    edges: DataFrame, vectors: DataFrame, degree: int, blocks: int
) -> DataFrame:
    """Generate candidate edges to neighbours of neighbours. Each block fetches each vector it needs only once."""

    def request_vectors(block: int, messages: pa.Table) -> Iterator[pa.Table]:
        neighbourhoods = _build_neighbourhoods(messages, degree).drop_columns("score")
        neighbour_ids = pc.unique(neighbourhoods["neighbour"])
        yield pack_messages("circles", neighbourhoods, block)
        yield _pack_by_node_block(
            "needs",
            pa.table(
                {
                    "node": neighbour_ids,
                    "asker": np.full(len(neighbour_ids), block, np.int32),
                }
            ),
            blocks,
        )

    def serve_vectors(_: int, messages: pa.Table) -> Iterator[pa.Table]:
        yield filter_by_kind(messages, "circles")
        if requests := unpack_messages(messages, "needs"):
            local_vectors = unpack_messages(messages, "vectors").combine_chunks()
            local_vectors = kernels.with_score_thresholds(
                local_vectors,
                unpack_messages(messages, "edges", kernels.empty_edge_table()),
                degree,
            )
            vector_indices = pc.index_in(
                requests["node"], value_set=local_vectors["node"]
            ).to_numpy()
            for requester, request_indices in group_indices_by_key(
                requests["asker"].to_numpy()
            ):
                yield pack_messages(
                    "members",
                    local_vectors.take(vector_indices[request_indices]),
                    requester,
                )

    def run_local_join(_: int, messages: pa.Table) -> Iterator[pa.Table]:
        candidate_edges = kernels.local_join(
            unpack_messages(messages, "circles"),
            unpack_messages(messages, "members"),
            degree,
        )
        yield _pack_by_node_block("proposals", candidate_edges, blocks)

    request_messages = map_blocks(
        _add_reverse_edges(edges, degree, blocks), blocks, request_vectors
    )
    return map_blocks(
        map_blocks(request_messages.union(vectors).union(edges), blocks, serve_vectors),
        blocks,
        run_local_join,
    )


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam: int = 256,
    min_recall: float = 0.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find each query's approximate ``k`` nearest rows, as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    All queries traverse the graph together. Each keeps the top ``beam`` nodes it has visited and expands the best
    unexpanded ones at every step. Once none remain, the query has converged and is excluded from later steps. A query
    starts from a few entry points selected by its id, and from the row with that id, which is never returned.

    Large tables of unclustered vectors need a wider beam. If ``min_recall`` is set, recall is measured against brute
    force (see :func:`recall`) and the search is repeated with twice the beam until the target is met. For large query
    sets, the beam is first tuned on the recall sample alone.

    The score is the double-precision inner product, with ties broken by the smaller id. Queries that would not be
    valid for indexing (see :func:`build_graph`) return no rows.
    """
    beam = max(beam, k + 1)
    with Workspace(queries.sparkSession) as workspace:
        valid_queries = workspace.save(
            deduplicate_by_id(queries, id_col, vector_col)
            .dropna()
            .withColumnRenamed("id", "query")
        )
        blocks = _partition_graph(graph, workspace)
        query_sets = [valid_queries]
        if min_recall and valid_queries.count() > _PILOT_FROM:
            query_sets.insert(
                0,
                workspace.save(
                    valid_queries.orderBy(F.xxhash64("query")).limit(_SAMPLE_QUERIES)
                ),
            )
        for query_set in query_sets:
            while True:
                results = workspace.save(
                    _rank_results(
                        _beam_search(graph, blocks, query_set, k, beam, workspace),
                        graph.members,
                        k,
                    )
                )
                if (
                    not min_recall
                    or beam >= graph.size
                    or recall(graph, results, k) >= min_recall
                ):
                    break
                beam *= 2
        return keep(results)


def _partition_graph(graph: NeighbourGraph, workspace: Workspace) -> _PartitionedGraph:
    """Co-locate each edge with its target vector, so one task can both expand a node and score its neighbours."""
    num_partitions = _block_count(graph.nodes, graph.size, _SEARCH_BLOCK_NODES)

    def route_nodes_and_edges(batch: pa.Table) -> Iterator[pa.Table]:
        sources = batch["node"].take(pc.list_parent_indices(batch["neighbours"]))
        edges = pa.table(
            {"node": sources, "neighbour": pc.list_flatten(batch["neighbours"])}
        )
        yield _pack_by_node_block(
            "members", batch.select(["node", "vector"]), num_partitions
        )
        yield pack_messages(
            "links", edges, _hash_to_blocks(edges["neighbour"], num_partitions)
        )

    def build_block(_: int, messages: pa.Table) -> Iterator[pa.Table]:
        if members := unpack_messages(messages, "members"):
            edges = unpack_messages(messages, "links", kernels.empty_edge_table())
            payloads = {
                "members": [packed(members)],
                "links": [packed(kernels.build_block_adjacency(edges, members))],
            }
            yield pa.table({"block": messages["block"][:1], **payloads})

    routed = workspace.save(map_batches(graph.nodes, route_nodes_and_edges))
    is_edge = F.col("kind") == "links"
    max_block_edges = (
        routed.filter(is_edge)
        .groupBy("block")
        .agg(F.sum("records").alias("links"))
        .agg(F.max("links"))
        .first()[0]
    )
    num_replicas = math.ceil((max_block_edges or 1) / _BLOCK_LINKS)
    replica_ids = F.when(
        is_edge, F.array(F.pmod(F.hash("data"), num_replicas))
    ).otherwise(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    replicated = routed.withColumn("copy", F.explode(replica_ids)).withColumn(
        "block", F.col("block") * num_replicas + F.col("copy")
    )
    graph_blocks = map_blocks(
        replicated,
        num_partitions * num_replicas,
        build_block,
        "block int, members binary, links binary",
    )
    rows = workspace.save(graph_blocks, rows_per_file=1)
    workspace.release(routed)
    return _PartitionedGraph(rows, num_partitions * num_replicas, num_partitions)


def _beam_search(
    graph: NeighbourGraph,
    blocks: _PartitionedGraph,
    queries: DataFrame,
    k: int,
    beam: int,
    workspace: Workspace,
) -> DataFrame:
    """Return ``(query, node, score)`` for the top ``k + 1`` nodes in each query's converged beam."""
    beams = None
    converged_results = []
    expansion_width = beam // 3 + 1
    # Nodes are randomly partitioned, so cap each block's output per step at twice its share of the beam plus k + 1 results.
    limit = 2 * beam // blocks.homes + k + 1
    frontier = _initial_candidates(graph, queries)
    num_active = queries.count()

    def advance_beams(_: int, entries: pa.Table) -> Iterator[pa.Table]:
        yield kernels.advance_beams(entries, beam, expansion_width, k + 1)

    while num_active:
        use_broadcast = (
            num_active <= _GROUP_REQUESTS
            and num_active * expansion_width * 2 * graph.degree <= _BROADCAST_NODES
        )
        entries = _scored(
            frontier, blocks, limit, num_active, beams is not None, use_broadcast
        )
        if beams is not None:
            entries = entries.union(beams.filter("walking").select("query", "entries"))
        num_groups = _block_count(queries, num_active * beam, _BLOCK_ENTRIES)
        observation = Observation()
        next_beams = map_blocks(
            entries.withColumn("block", _query_group_id(num_groups)),
            num_groups,
            advance_beams,
            kernels.BEAM_SCHEMA,
        )
        previous_beams = beams
        beams = workspace.save(
            next_beams.observe(observation, F.count_if("walking").alias("n"))
        )
        workspace.release(previous_beams)
        previous_num_active = num_active
        num_active = observation.get["n"]
        if num_active < previous_num_active:
            results = beams.filter("not walking").select(
                "query", F.inline(F.arrays_zip("nodes", "scores"))
            )
            converged_results.append(workspace.save(results))
        frontier = (
            beams.filter("walking")
            .select("query", "floor", "candidates")
            .join(queries, "query")
        )
    empty_df = queries.select("query", "query", F.lit(0.0)).limit(0)
    return reduce(DataFrame.union, converged_results, empty_df).toDF(
        "query", "node", "score"
    )


def _query_group_id(num_groups: int) -> Column:
    return F.pmod(F.hash("query"), F.lit(num_groups))


def _initial_candidates(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    entry_pool = [
        row.node
        for row in graph.nodes.select("node")
        .orderBy(F.xxhash64("node"))
        .limit(_ENTRY_POOL)
        .collect()
    ]
    start = (
        F.pmod(F.hash("query"), F.lit(max(1, len(entry_pool) - _ENTRIES_PER_QUERY + 1)))
        + 1
    )
    entry_points = F.slice(
        F.lit(np.array(entry_pool, np.int64)), start, _ENTRIES_PER_QUERY
    )
    queries_with_node = queries.join(
        graph.members.withColumnRenamed("id", "query"), "query", "left"
    )
    candidates = F.array_union(F.array_compact(F.array("node")), entry_points)
    return queries_with_node.select(
        "query",
        "vector",
        F.lit(float("-inf")).alias("floor"),
        candidates.alias("candidates"),
    )


def _scored(
    wanted: DataFrame,
    blocks: _PartitionedGraph,
    limit: int,
    queries: int,
    expand: bool,
    few: bool,
) -> DataFrame:
    """Score the candidates in ``wanted`` within each block, or their neighbours if ``expand`` is set.

    ``queries`` is the number of active queries. If ``few`` is set, the requests are broadcast instead of shuffled.
    """
    requests = wanted.select("query", "vector", "floor", "candidates")

    def score_blocks(
        request_table: pa.Table, graph_table: pa.Table
    ) -> Iterator[pa.Table]:
        for members, edges in zip(graph_table["members"], graph_table["links"]):
            yield kernels.score_candidates(
                request_table,
                unpacked(members),
                unpacked(edges) if expand else None,
                limit,
            )

    if few:
        request_table = requests.toArrow()
        return map_batches(
            blocks.rows,
            lambda graph_table: score_blocks(request_table, graph_table),
            kernels.SCORED_ENTRIES_SCHEMA,
        )

    def route_requests(batch: pa.Table) -> Iterator[pa.Table]:
        yield pack_messages(
            "requests", batch, _hash_to_blocks(batch["query"], num_replicas)
        )

    def score_requests(_: int, messages: pa.Table) -> Iterator[pa.Table]:
        if request_table := unpack_messages(messages, "requests"):
            yield from score_blocks(request_table, filter_by_kind(messages, "graph"))

    num_replicas = math.ceil(queries / _GROUP_REQUESTS)
    num_blocks = blocks.count
    request_targets = F.sequence(
        F.col("block") * num_blocks, (F.col("block") + 1) * num_blocks - 1
    )
    replica_targets = F.sequence(
        F.col("block"),
        F.col("block") + (num_replicas - 1) * num_blocks,
        F.lit(num_blocks),
    )
    request_messages = map_batches(requests, route_requests).select(
        F.explode(request_targets).alias("block"), "kind", "data"
    )
    graph_messages = blocks.rows.select(
        F.explode(replica_targets).alias("block"),
        F.lit("graph").alias("kind"),
        "members",
        "links",
    )
    return map_blocks(
        request_messages.unionByName(graph_messages, allowMissingColumns=True),
        num_replicas * num_blocks,
        score_requests,
        kernels.SCORED_ENTRIES_SCHEMA,
    )


def _rank_results(scored_nodes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Expand each query's top nodes into its top ``k`` rows. At most ``k + 1`` duplicates of a vector are needed."""
    duplicate_rank = F.row_number().over(Window.partitionBy("node").orderBy("id"))
    rows = scored_nodes.join(
        members.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1),
        "node",
    ).filter("id != query")
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    ranked = rows.select(
        F.col("query").alias("query_id"),
        rank.alias("rank"),
        F.col("id").alias("vec_id"),
        "score",
    )
    return ranked.filter(F.col("rank") <= k)


def recall(
    graph: NeighbourGraph,
    results: DataFrame,
    k: int = 20,
    sample_queries: int = _SAMPLE_QUERIES,
) -> float:
    """Estimate recall@k of :func:`search` results on a sample of at most ``sample_queries`` indexed queries.

    Ground truth comes from one brute-force pass of the sample over all nodes. A result tied with it counts as a hit.
    """
    sample = (
        results.select(F.col("query_id").alias("id"))
        .distinct()
        .join(graph.members, "id")
    )
    sample = sample.orderBy(F.xxhash64("id")).limit(sample_queries)
    sample = sample.join(graph.nodes.select("node", "vector"), "node").toArrow()
    if not len(sample):
        return 1.0
    query_ids = sample["id"].to_numpy()
    query_vectors = to_padded_matrix(sample["vector"])

    def find_exact_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (
                query_vectors
                @ to_padded_matrix(batch["vector"], query_vectors.shape[1])[
                    :, : query_vectors.shape[1]
                ].T
            )
            top_indices = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            top_nodes = batch["node"].to_numpy()[top_indices]
            top_scores = np.take_along_axis(scores, top_indices, 1)
            columns = [
                np.repeat(query_ids, top_indices.shape[1]),
                top_nodes.ravel(),
                top_scores.ravel(),
            ]
            yield pa.record_batch(columns, ["query", "node", "score"])

    exact_scores = graph.nodes.select("node", "vector").mapInArrow(
        find_exact_top_k, "query long, node long, score double"
    )
    ground_truth = _rank_results(exact_scores, graph.members, k)
    score_threshold = F.min("score") - 1e-12 * F.abs(F.min("score"))
    thresholds = ground_truth.groupBy("query_id").agg(
        score_threshold.alias("bar"), F.count("*").alias("wanted")
    )
    results_by_query = (
        results.filter(F.col("rank") <= k)
        .join(thresholds, "query_id")
        .groupBy("query_id", "wanted")
    )
    hit_counts = results_by_query.agg(
        F.count_if(F.col("score") >= F.col("bar")).alias("hits")
    )
    return hit_counts.agg(F.sum("hits") / F.sum("wanted")).first()[0]
