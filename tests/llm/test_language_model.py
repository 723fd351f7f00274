"""Tests for the Pitman-Yor language model: exact counts, sampler distributions and model validity."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    get_fold,
    stored,
    tokenize_words,
)
from wardlens.llm import seating
from wardlens.llm.language_model import SamplingConfig, fit_language_model, score_texts
from wardlens.llm.parcels import pack_arrays, unpack
from wardlens.llm.queries import language_model_scores


def generate_markov_text(seed, num_words):
    """Generate text from a Markov chain in which each word has a few likely successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(num_words):
        word_ids.append((7 * word_ids[-1] + int(rng.paretovariate(0.8))) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids[1:])


TRAINING_TEXTS = [generate_markov_text(seed, 60) for seed in range(50)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(create_documents_df(spark, TRAINING_TEXTS))


def test_counts_match_brute_force_and_model_beats_unigram_baseline(spark, mixed_corpus):
    tokens = {
        doc_id: [*tokenize_words(row["text"], lower=True), None]
        for doc_id, row in stored(mixed_corpus).items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if get_fold(doc_id, 5) != 1
        for token in tokens[doc_id]
    )
    rows = collect_by_doc_id(language_model_scores(spark, mixed_corpus))
    total = counts.total()
    assert rows.keys() == tokens.keys()
    for doc_id, row in rows.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens[doc_id]
        )
        in_vocab_count = sum(token in counts for token in tokens[doc_id])
        assert list(row.values())[1:5] == [
            get_fold(doc_id, 5) == 1,
            len(tokens[doc_id]),
            in_vocab_count,
            total,
        ]
        assert row["base_score"] == pytest.approx(base_score, 1e-12)
        assert row["perplexity"] == pytest.approx(
            10 ** (-row["score"] / row["n_tokens"])
        )
    assert (
        sum(
            row["score"] - row["base_score"] for row in rows.values() if row["held_out"]
        )
        > 0
    )


def test_context_table_count_equals_root_customer_count(model):
    counts = {row.shard: unpack(row.parcel)[1] for row in model.vocabulary.collect()}
    diff_by_sweep = Counter()
    for row in model.restaurants.collect():
        (sweep,), context_tables, customers, tables = unpack(row.parcel)
        assert np.all(tables <= customers) and np.all(
            np.maximum(customers, context_tables) <= counts[row.shard]
        )
        diff_by_sweep[sweep] += context_tables.sum() - customers.sum()
    assert dict(diff_by_sweep) == {sweep.number: 0 for sweep in model.sweeps}


def test_scores_approximate_sequential_gibbs_sampler(spark, model):
    rng, sweep = random.Random(0), model.sweeps[-1]
    table_sizes = defaultdict(list)
    customer_counts = Counter()
    table_counts = Counter()

    def get_bigrams(text):
        return zip(["", *text.split()], [*text.split(), ""])

    def get_table_weights(context, word):
        strength = sweep.root_strength if context is None else sweep.strength
        parent_prob = (
            1 / (model.distinct_tokens + 1)
            if context is None
            else get_probability(None, word)
        )
        raw_weights = [
            *(size - 0.5 for size in table_sizes[context, word]),
            (strength + 0.5 * table_counts[context]) * parent_prob,
        ]
        return [
            weight / (strength + customer_counts[context]) for weight in raw_weights
        ]

    def get_probability(context, word):
        return sum(get_table_weights(context, word))

    def update_seating(context, word, delta):
        sizes = table_sizes[context, word]
        weights = get_table_weights(context, word) if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        previous_table_count = len(sizes)
        sizes[:] = filter(
            None,
            (size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])),
        )
        customer_counts[context] += delta
        if len(sizes) != previous_table_count:
            table_counts[context] += delta
            if context is not None:
                update_seating(None, word, delta)

    test_texts = [
        generate_markov_text(seed, 300) + " unseen" for seed in range(100, 103)
    ]
    mean_probs = Counter()
    for iteration in range(12):
        for bigram in (
            bigram for text in TRAINING_TEXTS for bigram in get_bigrams(text)
        ):
            for delta in (-1, 1) if iteration else (1,):
                update_seating(*bigram, delta)
        if iteration >= 6:
            mean_probs.update(
                {
                    bigram: get_probability(*bigram) / 6
                    for text in test_texts
                    for bigram in get_bigrams(text)
                }
            )
    rows = collect_by_doc_id(score_texts(create_documents_df(spark, test_texts), model))
    for doc_id, text in enumerate(test_texts):
        assert rows[doc_id]["score"] == pytest.approx(
            sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text)),
            rel=0.01,
        )
        assert rows[doc_id]["score"] > 0.75 * rows[doc_id]["base_score"]


@pytest.mark.parametrize("fullest_tiles", [1, 3, 1024])
def test_tile_splitting_and_duplicate_rows_do_not_change_scores(
    spark, model, monkeypatch, fullest_tiles
):
    monkeypatch.setattr("wardlens.llm.language_model.FULLEST_TILES", fullest_tiles)
    rows = [
        (i % 20 or None, generate_markov_text(i % 20, 50) + " w1 w2" * 30)
        for i in range(30)
    ]
    unsplit_df = score_texts(create_documents_df(spark, rows[:20]), model)
    expected = {
        doc_id: pytest.approx(row)
        for doc_id, row in collect_by_doc_id(unsplit_df).items()
    }
    actual = (
        score_texts(
            create_documents_df(spark, rows).repartition(3), model, tile_tokens=40
        )
        .toArrow()
        .to_pylist()
    )
    assert len(actual) == 30 and all(row == expected[row["doc_id"]] for row in actual)


def test_model_is_independent_of_partitioning(spark):
    docs = create_documents_df(spark, TRAINING_TEXTS)
    config = SamplingConfig(burn_in=0, samples=1, tile_tokens=100)
    first_model, second_model = (
        fit_language_model(docs.repartition(num_partitions), config)
        for num_partitions in (1, 5)
    )
    assert first_model.side > 4 and first_model.sweeps == second_model.sweeps


@pytest.mark.parametrize(
    ("customers", "pull"), [(1, 5.0), (2, 0.3), (6, 0.05), (12, 2.0), (40, 30.0)]
)
def test_table_counts_follow_generalised_stirling_distribution(customers, pull):
    stirling = np.eye(customers + 1)[1]
    for num_seated in range(1, customers):
        stirling = (
            np.roll(stirling, 1)
            + (num_seated - seating.DISCOUNT * np.arange(customers + 1)) * stirling
        )
    weights = stirling * pull ** np.arange(customers + 1)
    samples = seating.sample_table_counts(
        np.random.default_rng(0), np.full(200_000, customers), pull
    )
    assert np.bincount(samples, minlength=customers + 1) / len(
        samples
    ) == pytest.approx(weights / weights.sum(), abs=0.005)


def test_recovers_strength_parameter_from_simulated_data():
    rng = np.random.default_rng(0)
    table_counts = np.zeros(500, int)
    for num_seated in range(200):
        table_counts += rng.random(500) < seating.new_table_probability(
            num_seated, table_counts, 16
        )
    assert (
        seating.sample_strength(
            rng, seating.strength_log_likelihood(np.full(500, 200), table_counts)
        )
        == 16
    )


@given(st.lists(st.lists(st.integers(-(2**63), 2**63 - 1))), st.booleans())
@settings(deadline=None, database=None)
def test_pack_arrays_round_trip(arrays, ascending):
    arrays = [sorted(array) if ascending else array for array in arrays]
    assert [
        array.tolist()
        for array in unpack(
            pack_arrays(*(np.array(array, np.int64) for array in arrays))
        )
    ] == arrays
