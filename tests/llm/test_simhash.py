import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from ringload.llm import components as graph
from ringload.llm.frames import Workspace
from ringload.llm.simhash import find_close_pairs, drop_near_duplicates, simhash_groups
from tests.llm.samples import (
    reference_connected_components,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_brute_force(spark):
    rng = random.Random(1)
    originals = [generate_text(rng, 400) for _ in range(5)]
    rows = make_edge_case_rows() + [
        (100 + n, apply_random_edits(rng, rng.choice(originals), n % 3))
        for n in range(120)
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_connected_components(
        set(fingerprints),
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= 2
        ],
    )
    ids_by_root = {
        root: [
            i
            for (i, _), fp in zip(rows, fingerprints)
            if roots[fp] == root and i is not None
        ]
        for root in roots.values()
    }
    expected = Counter(
        (i, fp, min(ids_by_root[roots[fp]], default=None))
        for (i, _), fp in zip(rows, fingerprints)
    )

    actual = simhash_groups(
        documents(spark, rows, ("fingerprint", "component_id", "root")), bucket_limit=8
    ).collect()

    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
        )
        == expected
    )
    assert len(set(roots.values())) < len(set(fingerprints))


@pytest.mark.parametrize("distance", [0, 3])
def test_oversized_buckets_are_split_without_missing_or_duplicate_pairs(
    spark, distance
):
    rng = random.Random(2)
    fingerprints = {
        sum(1 << bit for bit in {*rng.sample(range(64), rng.randrange(4))})
        for _ in range(150)
    }
    signed = [value - (value >> 63 << 64) for value in fingerprints]
    expected = [
        (a, b)
        for a in signed
        for b in signed
        if a > b and ((a ^ b) % 2**64).bit_count() <= distance
    ]
    with Workspace(spark) as workspace:
        df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
        assert sorted(
            map(tuple, find_close_pairs(df, distance, 30, workspace).collect())
        ) == sorted(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(3), 300)
    other = generate_text(random.Random(4), 300)
    rows = [
        (7, text),
        (3, text.upper()),
        (3, text.upper()),
        (3, other),
        (9, None),
        (8, ""),
        (None, other),
        (None, "lone"),
    ]
    actual = drop_near_duplicates(
        documents(spark, rows, ("id", "row", "hash"))
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        [(3, text.upper()), (3, other), (8, ""), (None, "lone")]
    )
    assert {row[2:] for row in actual} == {("extra",) * 3}


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_path_and_star_graphs_across_tasks(spark, many_tasks):
    rng = random.Random(5)
    path = rng.sample(range(-500, 500), 200)
    edges = [
        *zip(path, path[1:]),
        *((10_000, 1000 + n) for n in range(300)),
        (5000, 5000),
        (path[1], path[0]),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
