import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quadbyte.llm import jobs, near_dedup, shingles
from quadbyte.llm.components import connected_components
from tests.helpers import LONG_MAX, LONG_MIN, make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_documents,
    random_words,
    read_table_rows,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows):
    """Cluster documents by weighted Jaccard similarity, comparing all pairs sharing a shingle."""
    shingle_weights, postings = [], defaultdict(list)
    for doc_index, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingle_weights.append(
            Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
        )
        for shingle in shingle_weights[-1]:
            postings[shingle].append(doc_index)
    for weights in shingle_weights:
        for shingle in weights:
            idf = 1 + math.log(len(rows) / len(postings[shingle]))
            weights[shingle] *= round(32 * (1 + math.log(idf)))

    candidate_groups = set(map(tuple, postings.values()))
    totals = [weights.total() for weights in shingle_weights]
    edges = []
    for left, right in {
        pair for group in candidate_groups for pair in itertools.combinations(group, 2)
    }:
        shared_shingles = shingle_weights[left].keys() & shingle_weights[right].keys()
        intersection = sum(
            min(shingle_weights[left][shingle], shingle_weights[right][shingle])
            for shingle in shared_shingles
        )
        edge = rows[left][0], rows[right][0]
        if (
            intersection / (totals[left] + totals[right] - intersection) >= 0.8
            and None not in edge
        ):
            edges.append(edge)
    cluster_ids = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return Counter(
        (doc_id, cluster_ids[doc_id], cluster_ids[doc_id] == doc_id)
        for doc_id, _ in rows
    )


def apply_random_edits(rng, words, num_edits, alphabet="xy"):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(alphabet)
    return words


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 300, [1] * 200 + [0] * 100),
        ([100] * 9, [80] * 9),
        ([5, 900, 40, 0], [700, 90, 40, 7]),
    ],
)
def test_minhash_collision_rate_approximates_weighted_jaccard(one, other):
    rng = np.random.default_rng(8)
    one, other = np.array(one), np.array(other)
    matches = []
    for _ in range(100):
        shingle_hashes = rng.integers(0, 2**64, len(one), np.uint64)
        signatures = (
            shingles.weighted_minhash(shingle_hashes[v > 0], v[v > 0], 160)
            for v in (one, other)
        )
        matches.append(np.equal(*signatures))
    similarity = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert np.mean(matches) == pytest.approx(similarity, abs=0.015)
    band_matches = np.reshape(matches, (-1, 5)).all(axis=1)
    assert band_matches.mean() == pytest.approx(similarity**5, abs=0.03)


def test_clusters_match_brute_force_when_groups_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 60_000)
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 200_000)
    rng = random.Random(9)
    base_words = random_words(rng, 100)
    shared_prefix = random_words(rng, 60)
    texts = [apply_random_edits(rng, base_words, rng.randrange(5)) for _ in range(200)]
    texts += [shared_prefix + random_words(rng, rng.choice([3, 30])) for _ in range(40)]
    texts += [shared_prefix + random_words(rng, 12)] * 30 + [
        shared_prefix + random_words(rng, 12)
    ] * 30
    texts += [random_words(rng, 50) for _ in range(30)]
    texts += itertools.accumulate(
        [base_words[::-1], *[1] * 20], lambda *args: apply_random_edits(rng, *args)
    )
    texts += [
        ["ha"] * 100,
        ["ha"] * 90,
        ["ha"] * 30,
        ["short"],
        ["SHORT"],
        ["short", "too"],
    ]
    rows = list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))
    rows += [
        *EDGE_CASE_ROWS,
        (None, rows[0][1]),
        (50, f"{EDGE_CASE_TEXTS[-1]} and an ending"),
    ]

    expected = brute_force_near_duplicates(rows)
    assert (
        Counter(
            collect_sorted(near_dedup.mark_near_duplicates(make_documents(spark, rows)))
        )
        == expected
    )
    assert 50 < sum(is_kept for _, _, is_kept in expected) < 250


@pytest.mark.usefixtures("either_join")
def test_keeps_one_full_row_per_cluster(spark):
    rng = random.Random(10)
    words = random_words(rng, 200)
    texts = [
        words,
        apply_random_edits(rng, words, 1),
        words,
        words[:100] + random_words(rng, 100),
    ]
    docs_df = make_documents(spark, zip([5, 3, 8, 9], map(" ".join, texts)))
    deduplicated_df = near_dedup.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduplicated_df.select("doc_id", "class_id")) == [
        (3, "clash"),
        (9, "clash"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, "all alone")]])
def test_handles_empty_or_single_document_corpus(spark, rows):
    marked_df = near_dedup.mark_near_duplicates(make_documents(spark, rows))
    assert collect_sorted(marked_df) == [(1, 1, True)] * len(rows)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(11)
    edges = [
        *itertools.pairwise(range(40)),
        *itertools.pairwise(rng.sample(range(100, 160), 60)),
    ]
    edges += [(LONG_MAX, node) for node in (LONG_MIN, *range(200, 260))]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    component_ids = find_connected_components(itertools.chain(*edges), edges)
    edges_df = make_df(
        spark, [*edges, edges[0], (600, 600), (None, 601)], "a bigint, b bigint"
    )
    expected = [
        (node, component_id)
        for node, component_id in sorted(component_ids.items())
        if node != component_id
    ]
    assert collect_sorted(connected_components(edges_df)) == expected


def test_job_matches_brute_force(spark, sample_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_table_rows(sample_tables, "documents")
    ]
    assert Counter(
        collect_sorted(jobs.find_near_copies(spark, sample_tables))
    ) == brute_force_near_duplicates(rows)
