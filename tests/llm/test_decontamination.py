"""Tests that decontamination detects injected benchmark items, keeps clean documents and matches brute force."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import create_documents_df, generate_text, stored, tokenize_words
from tests.support import collect_multiset, create_df, collect_tuples
from wardlens.llm.decontamination import (
    MultiIndex,
    SearchConfig,
    drop_contaminated,
    find_contamination,
)
from wardlens.llm.queries import contaminated_documents

BENCHMARK_SCHEMA = "item_id long, text string"


def test_detects_exactly_the_quoted_items(spark, typical):
    items = pq.read_table(f"{typical}/benchmark.parquet").to_pylist()
    texts = {
        doc_id: " ".join(tokenize_words(row["text"]))
        for doc_id, row in stored(typical).items()
    }
    expected = {
        (doc_id, item["item_id"])
        for item in items
        for doc_id in texts
        if " ".join(tokenize_words(item["text"])) in texts[doc_id]
    }
    assert (
        set(
            collect_tuples(
                contaminated_documents(spark, typical).select("doc_id", "item_id")
            )
        )
        == expected
        != set()
    )


def test_detects_reformatted_and_edited_items(spark):
    item = generate_text(0, 45).split()
    edited = [*item[:20], "changed", *item[21:]]
    variants = [
        item,
        [word.upper() + "!" for word in item],
        edited,
        item[:10],
        item[::-1],
    ]
    texts = [
        f"{generate_text(i + 1, 100)} {' '.join(words)}\n{generate_text(i + 50, 100)}"
        for i, words in enumerate(variants)
    ]
    texts += [
        " ".join(item[:-3]),
        " ".join(item[:22]),
        " ".join(item[22:]),
        None,
        "yes",
    ]
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, " ".join(item)), (1, " ".join(item)), (2, "yes"), (3, None)],
    )
    matches_df = find_contamination(create_documents_df(spark, texts), benchmark_df)
    assert sorted(
        collect_tuples(matches_df.select("doc_id", "first_word", "similarity"))
    ) == [
        (0, 100, 1),
        (1, 100, 1),
        (2, 100, pytest.approx(36 / 41)),
        (5, 0, pytest.approx(38 / 41)),
    ]
    clean_df = drop_contaminated(create_documents_df(spark, texts), benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 6, 7, 8, 9]


@pytest.mark.parametrize(
    ("search", "least_recall"), [(SearchConfig(), 1), (SearchConfig(radius=23), 1)]
)
def test_recall_for_items_truncated_to_similarity_threshold(
    spark, search, least_recall
):
    items = [generate_text(1000 + i, 14 + i % 46).split() for i in range(400)]
    excerpts = (" ".join(item[(len(item) - 4) // 5 :]) for item in items)
    docs = create_documents_df(
        spark,
        [
            f"{generate_text(i, 60)} {excerpt} {generate_text(5000 + i, 60)}"
            for i, excerpt in enumerate(excerpts)
        ],
    )
    matches_df = find_contamination(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items))),
        search,
    )
    pairs = collect_tuples(matches_df.select("doc_id", "item_id"))
    assert len(pairs) >= least_recall * len(items) and all(
        doc_id == item_id for doc_id, item_id in pairs
    )


def test_matches_on_similarity_regardless_of_hamming_distance(spark):
    rng = random.Random(1)
    items = [
        [f"w{i}x{position}" for position in range(rng.randint(5, 120))]
        for i in range(60)
    ]
    # Replacing the truncated prefix with one repeated word biases the fingerprint towards that word's hash.
    texts = [
        ["la"] * 40 + item[(len(item) - 4) // 5 + offset :] + ["la"] * 40
        for item in items
        for offset in (0, 1)
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches = find_contamination(
        create_documents_df(spark, map(" ".join, texts)), benchmark_df
    ).collect()
    expected = [(2 * i, i, 40 - (len(item) - 4) // 5) for i, item in enumerate(items)]
    assert (
        sorted((row.doc_id, row.item_id, row.first_word) for row in matches) == expected
    )
    assert max(row.distance for row in matches) > 23


def test_shared_template_alone_does_not_match(spark):
    template = generate_text(0, 40)
    benchmark_df = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(i, f"{template} {generate_text(i, 6)}") for i in range(1, 60)],
    )
    docs = create_documents_df(
        spark,
        [f"{template} {generate_text(99, 30)}", f"{template} {generate_text(7, 6)}"],
    )
    assert collect_tuples(
        find_contamination(docs, benchmark_df).select("doc_id", "item_id")
    ) == [(1, 7)]


@pytest.mark.parametrize("words_per_pass", [250, 1 << 20])
def test_search_matches_brute_force(spark, words_per_pass):
    rng = random.Random(0)
    config = SearchConfig(
        shingle_words=2, min_similarity=0.6, radius=12, words_per_pass=words_per_pass
    )
    items = [rng.choices("abcdef", k=rng.randint(4, 9)) for _ in range(8)]
    texts = [rng.choices("abcdefgh", k=rng.randint(0, 40)) for _ in range(150)]
    item_frequency = Counter(
        shingle for item in items for shingle in set(zip(item, item[1:]))
    )

    def simhash(words):
        hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )

    def compute_weighted_overlap(item, window):
        overlap = Counter(zip(item, item[1:])) & Counter(zip(window, window[1:]))
        return sum(
            count * math.log1p(len(items) / item_frequency[shingle])
            for shingle, count in overlap.items()
        )

    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            windows = (
                text[start : start + len(item)]
                for start in range(max(len(text) - len(item), 0) + 1)
            )
            candidates = (
                window
                for window in windows
                if (simhash(window) ^ simhash(item)).bit_count() <= 12
            )
            max_overlap = max(
                (compute_weighted_overlap(item, window) for window in candidates),
                default=0,
            )
            similarity = round(max_overlap / compute_weighted_overlap(item, item), 9)
            if similarity >= 0.6:
                expected.append((doc_id, item_id, similarity))
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, enumerate(map(" ".join, items)))
    matches_df = find_contamination(
        create_documents_df(spark, map(" ".join, texts)), benchmark_df, config
    )
    assert (
        collect_multiset(
            matches_df.selectExpr("doc_id", "item_id", "round(similarity, 9)")
        )
        == collect_multiset(expected)
        and len(expected) > 10
    )


@pytest.mark.parametrize("radius", [0, 3, 14])
def test_multi_index_returns_all_pairs_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = (
        np.packbits(rng.random((300, 64)) < rng.random((300, 1)) / 4, axis=1)
        .view(np.uint64)
        .ravel()
    )
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    expected = {(i, j, distances[i, j]) for i, j in np.argwhere(distances <= radius)}
    assert MultiIndex(fingerprints, radius).within_radius(fingerprints) == expected
