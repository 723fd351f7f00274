"""Text scoring with a hierarchical Pitman-Yor language model (Teh, 2006), fitted on all training tokens.

Each context token has a Chinese restaurant process over the tokens that follow it. These share the root restaurant
as their parent, whose base distribution is uniform over the vocabulary plus one unknown token. A Gibbs sweep
resamples the context restaurants given the root, then the root given their table counts, then both strength
parameters. Predictions are averaged over the sweeps after burn-in.

Counts and seating arrangements are never broadcast or collected, apart from a few aggregates per shard. They stay
partitioned into the shards and tiles of ``bigram_tiles``, and the bigrams to be scored are shuffled to them.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm import bigram_tiles as tiles
from wardlens.llm import seating
from wardlens.llm.bigram_tiles import (
    END_TOKEN,
    TILE_KEY_COLUMNS,
    UNKNOWN_TOKEN,
    replicate_shards_to_tiles,
    lookup_indices,
)
from wardlens.llm.chunks import Columns
from wardlens.llm.corpus import (
    DOC_KEY_COLUMNS,
    key_columns,
    select_keyed_texts,
    sanitized_text,
)
from wardlens.llm.parcels import cogroup_and_apply, pack_arrays, unpack
from wardlens.operators.joins import null_safe_join, union_all
from wardlens.sources.scratch import materialize, releasing_shuffles

# Typical token length including its space. Used only for size estimates.
BYTES_PER_TOKEN = 6
# Number of largest tiles that are sized individually. All other tiles use the task count of the smallest of these.
FULLEST_TILES = 1024


class SamplingConfig(NamedTuple):
    """Gibbs sampling settings: the number of burn-in and averaged sweeps, and the target token count per task."""

    burn_in: int = 3
    samples: int = 3
    seed: int = 0
    tile_tokens: int = 5 << 20


class SweepState(NamedTuple):
    """Global parameters shared by all restaurants after a Gibbs sweep."""

    number: int
    strength: float
    root_strength: float
    root_customers: int
    root_tables: int
    root_pull: float


class PitmanYorModel(NamedTuple):
    """A fitted model. Its DataFrames are kept in shared storage, with one packed payload per shard or tile (and sweep)."""

    side: int
    tokens: int
    distinct_tokens: int
    sweeps: Sequence[SweepState]
    vocabulary: DataFrame
    bigrams: DataFrame
    restaurants: DataFrame
    tables: DataFrame


class TileReplication(NamedTuple):
    """Number of scoring tasks per tile: ``usual`` is the default, and ``hot`` holds higher counts for skewed tiles."""

    usual: int
    hot: Mapping[int, int]


def fit_language_model(
    docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit the model by counting all tokens and bigrams in ``docs`` and sampling their seating arrangements.

    Texts are split on ASCII whitespace, A to Z are lowercased, and each row gets one end token. Null texts are
    treated as empty, and duplicate rows are each counted. The model depends on the seed but not on partitioning.
    With empty input, every token is unknown and has probability 1.
    """
    if config.burn_in < 0 or config.samples < 1:
        raise ValueError("at least one sweep must be kept")
    texts = docs.select(sanitized_text())
    with releasing_shuffles(docs.sparkSession):
        side, n_tokens, vocab_size, vocabulary = tiles.count_tokens(
            texts, config.tile_tokens
        )
        bigrams = tiles.count_bigrams(texts, vocabulary, side)
        # Every bigram starts with one table. Only bigrams that occur more than once can ever have more.
        initial_marginals = tiles.route_marginals_to_shards(bigrams)
        sweep = SweepState(0, 1.0, 1.0, 0, 0, 1.0)
        restaurants, sweep = _resample_root(
            vocabulary, initial_marginals, sweep, vocab_size, config.seed
        )
        history = []
        for iteration in range(config.burn_in + config.samples):
            tables = cogroup_and_apply(
                TILE_KEY_COLUMNS,
                partial(_resample_tile, sweep, vocab_size, config.seed),
                "row int, column int, parcel binary, margins array<binary>",
                repeated=bigrams.withColumnRenamed("repeated", "parcel"),
                contexts=replicate_shards_to_tiles(restaurants, "row", side),
                words=replicate_shards_to_tiles(restaurants, "column", side),
            )
            if iteration >= config.burn_in:
                tables = materialize(tables)
            marginals = initial_marginals.unionByName(
                tiles.route_marginals_to_shards(tables)
            )
            restaurants, sweep = _resample_root(
                vocabulary, marginals, sweep, vocab_size, config.seed
            )
            history.append((sweep, restaurants, tables))
    sweeps, restaurants, tables = zip(*history[config.burn_in :])
    seatings = union_all(restaurants), union_all(tables)
    return PitmanYorModel(
        side, n_tokens, vocab_size, sweeps, vocabulary, bigrams, *seatings
    )


def score_texts(
    docs: DataFrame,
    model: PitmanYorModel,
    *,
    tile_tokens: int = SamplingConfig().tile_tokens
) -> DataFrame:
    """Return each row's key, ``n_tokens``, ``n_known`` (seen in training), ``base_score``, ``score`` and ``perplexity``.

    ``score`` is the text's log10 probability under the model, and ``base_score`` is the same under a unigram model
    with add-0.5 smoothing. A null or empty text consists of just the end token. Long texts are not truncated.
    Identical texts get the same score, and duplicate rows are each scored. Empty input produces empty output.
    Other columns are ignored.
    """
    replication = _plan_tile_replication(docs, model, tile_tokens)
    hot_tile_replicas = F.from_json(
        F.lit(json.dumps(replication.hot)), "map<string, int>"
    )
    tile = F.col("row") * model.side + F.col("column")
    n_replicas = F.coalesce(
        F.try_element_at(hot_tile_replicas, tile.cast("string")),
        F.lit(replication.usual),
    )

    def replicate(parcels: DataFrame) -> DataFrame:
        return parcels.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), n_replicas - 1))
        )

    partial_sums = cogroup_and_apply(
        [*TILE_KEY_COLUMNS, "copy"],
        partial(_score_tile, model.sweeps, model.tokens, model.distinct_tokens),
        "doc_id long, text_hash long, ends long, n_tokens long, n_known long, base_score double, score double",
        requests=tiles.map_blocks(
            select_keyed_texts(docs),
            partial(_build_score_requests, model.side, replication),
            "row int, column int, copy int, parcel binary",
        ),
        once=replicate(model.bigrams.withColumnRenamed("once", "parcel")),
        repeated=replicate(model.bigrams.withColumnRenamed("repeated", "parcel")),
        tables=replicate(model.tables),
        contexts=replicate(
            replicate_shards_to_tiles(model.vocabulary, "row", model.side)
        ),
        words=replicate(
            replicate_shards_to_tiles(model.vocabulary, "column", model.side)
        ),
        context_seats=replicate(
            replicate_shards_to_tiles(model.restaurants, "row", model.side)
        ),
        word_seats=replicate(
            replicate_shards_to_tiles(model.restaurants, "column", model.side)
        ),
    )
    # Rows with the same key are summed together. Each has one end token, so dividing by that count gives per-row values.
    totals = partial_sums.groupBy(*DOC_KEY_COLUMNS).agg(
        *(
            (F.sum(name) / F.sum("ends")).cast("long").alias(name)
            for name in ("n_tokens", "n_known")
        ),
        *(
            (F.sum(name) / F.sum("ends")).alias(name)
            for name in ("base_score", "score")
        ),
    )
    scored = null_safe_join(docs.select(key_columns()), totals, DOC_KEY_COLUMNS)
    return scored.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )


def _resample_tile(
    sweep: SweepState,
    distinct: int,
    seed: int,
    row: int,
    column: int,
    *,
    repeated: list,
    contexts: list,
    words: list
) -> Columns:
    """Sample table counts for a tile's repeated bigrams. Tiles in a row share a seed for their auxiliary variables."""
    cells, customers = unpack(repeated[0])
    context_tables = unpack(contexts[0])[1]
    root_probs = _compute_root_probabilities(sweep, distinct, *unpack(words[0])[2:])
    auxiliary_vars = seating.sample_auxiliary_variables(
        _create_rng(seed, sweep, "openness", row), sweep.strength, context_tables
    )
    new_table_weights = (
        auxiliary_vars[cells // len(root_probs)] * root_probs[cells % len(root_probs)]
    )
    tables = seating.sample_table_counts(
        _create_rng(seed, sweep, "tile", row, column), customers, new_table_weights
    )
    return {
        "row": [row],
        "column": [column],
        "parcel": [pack_arrays([sweep.number + 1], tables)],
        "margins": [
            tiles.compute_marginals(
                cells, tables - 1, len(context_tables), len(root_probs)
            )
        ],
    }


def _resample_root(
    vocabulary: DataFrame,
    marginals: DataFrame,
    prev_sweep: SweepState,
    distinct: int,
    seed: int,
) -> tuple[DataFrame, SweepState]:
    """Resample the root restaurant and the global parameters, treating each context table as a root customer.

    Each shard's payload holds the sweep number, followed by three per-token arrays: context table counts,
    root customer counts and root table counts.
    """

    def resample_shard(shard: int, *, vocabulary: list, margins: list) -> Columns:
        _, counts = unpack(vocabulary[0])
        context_tables, customers = totals = np.zeros((2, len(counts)), np.int64)
        for (axis,), tables in map(unpack, margins):
            totals[axis] += tables
        rng = _create_rng(seed, prev_sweep, "root", shard)
        tables = np.append(
            seating.sample_table_counts(rng, customers[:-1], prev_sweep.root_pull), 0
        )
        return {
            "shard": [shard],
            "parcel": [
                pack_arrays([prev_sweep.number + 1], context_tables, customers, tables)
            ],
            "customers": [customers.sum()],
            "tables": [tables.sum()],
            "evidence": [seating.strength_log_likelihood(counts, context_tables)],
        }

    schema = (
        "shard int, parcel binary, customers long, tables long, evidence array<double>"
    )
    restaurants = materialize(
        cogroup_and_apply(
            ["shard"], resample_shard, schema, vocabulary=vocabulary, margins=marginals
        )
    )
    shard_stats = sorted(restaurants.drop("parcel").collect())
    _, customers, tables, log_likelihood = (
        np.sum(column, axis=0) for column in zip(*shard_stats)
    )
    rng = _create_rng(seed, prev_sweep, "strengths")
    strength = seating.sample_strength(rng, log_likelihood)
    root_strength = seating.sample_strength(
        rng, seating.strength_log_likelihood(customers, tables)
    )
    new_table_weight = float(
        seating.sample_auxiliary_variables(rng, root_strength, tables)
    ) / (distinct + 1)
    return restaurants, SweepState(
        prev_sweep.number + 1,
        strength,
        root_strength,
        int(customers),
        int(tables),
        new_table_weight,
    )


def _plan_tile_replication(
    docs: DataFrame, model: PitmanYorModel, tile_tokens: int
) -> TileReplication:
    """Choose the number of scoring tasks per tile, so that neither a hot bigram nor a larger corpus overloads a task."""
    estimated_tokens = (
        docs.agg(F.sum(F.octet_length(sanitized_text()) + 1)).first()[0] or 0
    ) / BYTES_PER_TOKEN
    largest_tiles = (
        model.bigrams.select(*TILE_KEY_COLUMNS, "tokens")
        .orderBy(F.desc("tokens"), *TILE_KEY_COLUMNS)
        .limit(FULLEST_TILES)
        .collect()
    )

    def estimate_replicas(tokens: int) -> int:
        fraction = max(tokens / max(model.tokens, 1), 1 / model.side**2)
        return max(round(fraction * estimated_tokens / tile_tokens), 1)

    replica_counts = {
        row * model.side + column: estimate_replicas(tokens)
        for row, column, tokens in largest_tiles
    }
    default_count = min(replica_counts.values())
    return TileReplication(
        default_count,
        {
            tile: count
            for tile, count in replica_counts.items()
            if count > default_count
        },
    )


def _build_score_requests(
    side: int, copies: TileReplication, keys: pa.Table, tokens: np.ndarray
) -> Iterator[Columns]:
    """Split a block's bigrams into one scoring request per tile replica, tagging each bigram with its document."""
    end_positions = np.flatnonzero(tokens == END_TOKEN)
    has_id = keys["doc_id"].is_valid().to_numpy()
    doc_ids = keys["doc_id"].fill_null(0).to_numpy()
    text_hashes = keys["text_hash"].to_numpy()
    for tile, positions in tiles.group_indices_by_value(
        tiles.assign_tiles(tokens, side)
    ):
        rows = np.searchsorted(end_positions, positions)
        n_replicas = copies.hot.get(tile, copies.usual)
        for replica, indices in tiles.group_indices_by_value(
            (doc_ids[rows] ^ text_hashes[rows]) % n_replicas
        ):
            contexts, words, cells = tiles.compute_local_cells(
                tokens, positions[indices]
            )
            order = np.argsort(cells)
            is_first = np.diff(rows[indices], prepend=-1) > 0
            doc_rows = rows[indices][is_first]
            doc_indices = np.cumsum(is_first) - 1
            doc_keys = has_id[doc_rows], doc_ids[doc_rows], text_hashes[doc_rows]
            payload = pack_arrays(
                contexts, words, cells[order], doc_indices[order], *doc_keys
            )
            yield {
                "row": [tile // side],
                "column": [tile % side],
                "copy": [replica],
                "parcel": [payload],
            }


def _score_tile(
    sweeps: Sequence[SweepState], tokens: int, distinct: int, *_: int, **parcels: list
) -> Columns:
    """Score the requested bigrams of one tile and return partial sums per document."""
    (contexts, context_counts), (words, word_counts) = unpack(
        parcels["contexts"][0]
    ), unpack(parcels["words"][0])
    singletons, (repeated, customers) = np.append(
        unpack(parcels["once"][0])[0], UNKNOWN_TOKEN
    ), unpack(parcels["repeated"][0])

    def unpack_by_sweep(
        input_name: str,
    ) -> Iterator[tuple[SweepState, list[np.ndarray]]]:
        payload_by_sweep = {
            unpack(payload, arrays=1)[0][0]: payload for payload in parcels[input_name]
        }
        return ((sweep, unpack(payload_by_sweep[sweep.number])[1:]) for sweep in sweeps)

    totals = context_counts[repeated // len(words)]
    repeated_probs = sum(
        seating.existing_table_probability(customers, tables, totals, sweep.strength)
        for sweep, (tables,) in unpack_by_sweep("tables")
    )
    singleton_probs = sum(
        seating.existing_table_probability(1, 1, context_counts, sweep.strength)
        for sweep in sweeps
    )
    backoff_by_sweep = [
        seating.new_table_probability(context_counts, counts[0], sweep.strength)
        for sweep, counts in unpack_by_sweep("context_seats")
    ]
    root_probs_by_sweep = [
        _compute_root_probabilities(sweep, distinct, *counts[1:])
        for sweep, counts in unpack_by_sweep("word_seats")
    ]
    repeated = np.append(repeated, UNKNOWN_TOKEN)
    repeated_probs = np.append(repeated_probs, 0)
    unigram_log_probs = np.log10((word_counts + 0.5) / (tokens + 0.5 * (distinct + 1)))

    partial_sums = {
        name: []
        for name in (
            *DOC_KEY_COLUMNS,
            "ends",
            "n_tokens",
            "n_known",
            "base_score",
            "score",
        )
    }
    for (
        request_contexts,
        request_words,
        request_cells,
        doc_indices,
        has_id,
        doc_ids,
        text_hashes,
    ) in map(unpack, parcels["requests"]):
        context_idx, word_idx = np.divmod(request_cells, len(request_words))
        is_end = (request_words == END_TOKEN)[word_idx]
        context_idx = lookup_indices(contexts, request_contexts)[context_idx]
        word_idx = lookup_indices(words, request_words)[word_idx]
        cells = context_idx * len(words) + word_idx
        probabilities = repeated_probs[
            lookup_indices(repeated, cells)
        ] + singleton_probs[context_idx] * (
            singletons[lookup_indices(singletons, cells)] == cells
        )
        for backoff, root_probs in zip(backoff_by_sweep, root_probs_by_sweep):
            probabilities += backoff[context_idx] * root_probs[word_idx]
        indices_to_count = (
            doc_indices[is_end],
            doc_indices,
            doc_indices[word_idx < len(words) - 1],
        )
        results = (
            pa.array(doc_ids, mask=has_id == 0),
            text_hashes,
            *(
                np.bincount(indices, minlength=len(doc_ids))
                for indices in indices_to_count
            ),
            np.bincount(doc_indices, unigram_log_probs[word_idx]),
            np.bincount(doc_indices, np.log10(probabilities / len(sweeps))),
        )
        for column, values in zip(partial_sums.values(), results):
            column.append(values)
    return {
        name: pa.chunked_array(column) if column else []
        for name, column in partial_sums.items()
    }


def _compute_root_probabilities(
    sweep: SweepState, distinct: int, customers: np.ndarray, tables: np.ndarray
) -> np.ndarray:
    uniform_prob = seating.new_table_probability(
        sweep.root_customers, sweep.root_tables, sweep.root_strength
    ) / (distinct + 1)
    return (
        seating.existing_table_probability(
            customers, tables, sweep.root_customers, sweep.root_strength
        )
        + uniform_prob
    )


def _create_rng(
    seed: int, sweep: SweepState, purpose: str, row: int = 0, column: int = 0
) -> np.random.Generator:
    """Create a generator seeded only from the arguments, so that task retries are deterministic."""
    return np.random.default_rng([seed, sweep.number, row, column, *purpose.encode()])
