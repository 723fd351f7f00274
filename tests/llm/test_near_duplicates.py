"""Tests that SimHash fingerprints and near-duplicate groups match brute force, including for dense clusters."""

import itertools

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    generate_text,
    stored,
    tokenize_words,
)
from tests.support import collect_multiset, create_df, collect_tuples
from wardlens.llm.hamming_join import (
    allocate_thresholds,
    group_correlated_bits,
    find_hamming_edges,
)
from wardlens.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from wardlens.llm.queries import near_duplicate_components


def reference_simhash(text):
    words = tokenize_words(text, lower=True)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if labels[src] != labels[dst]:
                labels[src] = labels[dst] = min(labels[src], labels[dst])
                changed = True
    return labels


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_brute_force(spark, mixed_corpus):
    fingerprints = {
        doc_id: reference_simhash(row["text"])
        for doc_id, row in stored(mixed_corpus).items()
    }
    edges = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*map(fingerprints.get, pair)) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert collect_multiset(
        near_duplicate_components(spark, mixed_corpus)
    ) == collect_multiset(expected)
    assert edges


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(0, 128), (1, 2), (2, 128), (2, 4), (3, 30), (5, 1000)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, radius, max_bucket):
    rng = np.random.default_rng(radius)
    centres = np.repeat(rng.integers(-(2**63), 2**63, 60), [300] + [6] * 59)
    noise = (
        np.packbits(rng.random((len(centres), 64)) < 0.04, axis=1)
        .view(np.int64)
        .ravel()
    )
    fingerprints = sorted({0, -1, -(2**63), *(centres ^ noise).tolist()})
    edges = collect_tuples(
        find_hamming_edges(
            create_df(spark, "fingerprint long", zip(fingerprints)),
            radius,
            max_bucket=max_bucket,
        )
    )
    reference_edges = [
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if distance(*pair) <= radius
    ]
    assert all(distance(*edge) <= radius for edge in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, reference_edges)


def test_threshold_allocation_has_minimum_cost():
    costs = np.random.default_rng(0).lognormal(0, 2, (3, 5, 200)).cumsum(axis=1)
    thresholds = allocate_thresholds(costs)
    valid_allocations = [
        allocation
        for allocation in itertools.product(range(5), repeat=3)
        if sum(allocation) == 4
    ]
    for i in range(200):
        assert tuple(thresholds[:, i] + 1) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), allocation, i].sum(),
        )
    assert thresholds.min() == -1 and thresholds.max() > 0


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(0)
    bits = (
        np.tile(rng.random((2000, 2)) < 0.5, 32) ^ (rng.random((2000, 64)) < 0.2)
    ).astype(float)
    groups = group_correlated_bits(bits.T @ bits / 2000, 2)
    assert sorted(sorted(group) for group in groups) == [
        list(range(0, 64, 2)),
        list(range(1, 64, 2)),
    ]


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(1, 6000)
    other_text = generate_text(2, 200)
    null_id_text = generate_text(3, 200)
    rows = [(7, text), (3, text + " more"), (3, text + " more"), (None, text)]
    rows += [(7, other_text), (None, null_id_text), (9, ""), (8, None)]
    docs = create_documents_df(spark, rows)
    expected_components = [
        (7, 3),
        (3, 3),
        (3, 3),
        (None, 3),
        (7, 7),
        (None, None),
        (9, 8),
        (8, 8),
    ]
    assert collect_multiset(
        find_near_duplicate_groups(docs).select("doc_id", "component_id")
    ) == collect_multiset(expected_components)
    assert collect_multiset(
        drop_near_duplicates(docs).select("doc_id", "text")
    ) == collect_multiset([rows[i] for i in (1, 4, 5, 7)])
