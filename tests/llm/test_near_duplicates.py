from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from cutline.llm.arrays import mix64
from cutline.llm.bag_minhash import compute_signatures
from cutline.llm.components import connected_components
from cutline.llm.near_duplicates import NearDuplicateDetector
from tests.compare import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def sign(bags, signature_size):
    entries = [
        (bag_id, key, weight)
        for bag_id, bag in enumerate(bags)
        for key, weight in bag.items()
    ]
    bag_ids, keys, weights = np.array(entries).T
    return compute_signatures(
        bag_ids, mix64(keys.astype(np.uint64) + 1), weights, len(bags), signature_size
    )


def find_component_roots(n_nodes, edges):
    roots = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def brute_force_clusters(rows):
    def count_shingles(text):
        words = (text or "").lower().encode().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    def is_similar(a, b):
        overlap = (
            sum(min(n, b[shingle]) for shingle, n in a.items())
            if len(a) < 3 * len(b)
            else 0
        )
        return 5 * overlap >= 4 * (a.total() + b.total() - overlap)

    bags = [count_shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    roots = find_component_roots(
        len(rows), [(a, b) for a, b in pairs if is_similar(bags[a], bags[b])]
    )
    for (doc_id, _), root in zip(rows, roots):
        member_ids = [
            row[0] for row, other_root in zip(rows, roots) if other_root == root
        ]
        yield doc_id, min(set(member_ids) - {None}, default=None), len(member_ids)


@pytest.fixture(scope="module")
def rows():
    base_text = generate_text(1, 200)
    passage = generate_text(2, 60)
    words = generate_text(3, 400).split()
    texts = [replace_random_words(base_text, n, n % 7) for n in range(40)]
    texts += [f"{passage} {generate_text(100 + n, 3 + n % 12)}" for n in range(30)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 200, 9)]
    texts += [" ".join(words[300 : 300 + n]) for n in (44, 54, 68)]
    texts += ["ha " * n for n in (20, 100, 110, 1000)] + ["ONE", base_text.upper()]
    Random(4).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_DOCUMENTS]


@pytest.mark.parametrize(
    "first, second",
    [
        ({1: 1}, {1: 2}),
        ({1: 3, 2: 20, 3: 1}, {1: 5, 2: 13, 4: 2}),
        ({1: 1_000_000, 2: 7}, {1: 700_001, 3: 90_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard_similarity(first, second):
    a, b = Counter(first), Counter(second)
    similarity = (a & b).total() / (a | b).total()
    signature_size = 8192
    signatures = sign([a, b], signature_size)
    std_error = (similarity * (1 - similarity) / signature_size) ** 0.5
    assert abs((signatures[0] == signatures[1]).mean() - similarity) <= 4 * std_error


def test_union_signature_is_elementwise_minimum_regardless_of_batch():
    rng = Random(5)
    for _ in range(20):
        a, b = (
            Counter({rng.randrange(6): rng.randint(1, 40) for _ in "abc"}) for _ in "ab"
        )
        assert (sign([a, b], 64).min(axis=0) == sign([a | b], 64)[0]).all()


@pytest.mark.parametrize(
    "finder",
    [
        NearDuplicateDetector(),
        NearDuplicateDetector(bands=12, slots_per_band=1, block_shingles=4000),
    ],
)
def test_clusters_match_brute_force_including_large_lsh_buckets(spark, rows, finder):
    clusters_df = finder.classes(documents(spark, rows))
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(
        brute_force_clusters(rows)
    )


def test_clusters_match_brute_force_with_salted_joins(
    spark, rows, no_broadcasts, tiny_salts
):
    rows_with_duplicates = [*rows, *[(5000 + n, rows[0][1]) for n in range(60)]]
    clusters_df = NearDuplicateDetector().classes(
        documents(spark, rows_with_duplicates)
    )
    assert to_sorted_tuples(clusters_df.collect()) == to_sorted_tuples(
        brute_force_clusters(rows_with_duplicates)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows, no_broadcasts):
    docs_df = documents(spark, rows)
    deduplicated_df = NearDuplicateDetector().keep_one(docs_df)
    clusters = {
        (cluster_id, size) for _, cluster_id, size in brute_force_clusters(rows)
    }
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples(row[:1] for row in clusters)


def test_connected_components_on_chains_stars_and_cycles(spark):
    rng = Random(6)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *[(199, n) for n in range(100, 150)]]
    edges += [rng.sample(range(200, 300), 2) for _ in range(70)]
    edges_df = spark.createDataFrame(
        [sorted(edge) for edge in edges], "low long, high long"
    )
    expected = [
        (node, root)
        for node, root in enumerate(find_component_roots(300, edges))
        if node != root
    ]
    assert collect_sorted_tuples(connected_components(edges_df)) == expected


def test_empty_table(spark):
    assert NearDuplicateDetector().classes(documents(spark, [])).count() == 0
