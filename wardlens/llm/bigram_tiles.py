"""Exact token and bigram counts for a corpus, partitioned to bound the memory used by each task.

Tokens are hash-partitioned into ``grid_size`` shards. Bigrams are partitioned into a square grid of tiles by
context shard and word shard, and the grid grows with the corpus. Each task processes one tile and its two
shards, so even the bigrams of the most frequent word are spread across a full row of tiles. Within a tile, a
bigram is encoded as a cell id: ``context_index * word_shard_size + word_index``, using shard-local indices.
"""

import math
from collections.abc import Callable, Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.chunks import (
    Batches,
    Columns,
    map_batches,
    release_memory,
    split_words,
    iter_text_chunks,
)
from wardlens.llm.parcels import cogroup_and_apply, pack_arrays, unpack
from wardlens.sources.scratch import materialize, staged

# Tokens are 63-bit hashes. The end-of-text token also serves as the context of a text's first word.
END_TOKEN = 0
# Sentinel at the end of every shard, with a count of 0. Represents any out-of-vocabulary token.
UNKNOWN_TOKEN = 2**63 - 1
# Block size for pre-aggregation before the shuffle; each distinct token or bigram is emitted once per block.
BLOCK_TOKENS = 4 << 20
MIN_GRID_SIZE = 4
# Approximate limit on distinct tokens per shard, as a fraction of the tokens per tile.
SHARD_FRACTION = 0.25

TILE_KEY_COLUMNS = ["row", "column"]


def count_tokens(texts: DataFrame, tile_tokens: int) -> tuple[int, int, int, DataFrame]:
    """Return the grid size, total token count, distinct token count and sharded vocabulary.

    The vocabulary has one row per ``shard``, with its sorted tokens and their counts packed into ``parcel``.
    """

    def count_block(_: pa.Table, tokens: np.ndarray) -> Iterator[Columns]:
        yield dict(zip(("token", "n"), _count_in_place(tokens)))

    def pack_shard(shard):
        shard = shard.sort_by("token")
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "parcel": [pack_arrays(shard["token"], shard["n"])],
            }
        )

    counts = (
        map_blocks(texts, count_block, "token long, n long")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    with staged(counts) as counts:
        n_tokens, vocab_size = counts.agg(
            F.zeroifnull(F.sum("n")), F.count("*")
        ).first()
        grid_size = math.ceil(
            max(
                MIN_GRID_SIZE,
                math.sqrt(n_tokens / tile_tokens),
                vocab_size / (SHARD_FRACTION * tile_tokens),
            )
        )
        sentinels = texts.sparkSession.range(grid_size, numPartitions=1).select(
            F.lit(UNKNOWN_TOKEN), F.lit(0), "id"
        )
        sharded = counts.withColumn("shard", F.col("token") % grid_size).union(
            sentinels
        )
        shards = (
            sharded.withColumn("shard", F.col("shard").cast("int"))
            .repartitionById(grid_size, "shard")
            .groupBy("shard")
        )
        return (
            grid_size,
            n_tokens,
            vocab_size,
            materialize(shards.applyInArrow(pack_shard, "shard int, parcel binary")),
        )


def count_bigrams(texts: DataFrame, vocabulary: DataFrame, grid_size: int) -> DataFrame:
    """Count bigrams and return one row per tile.

    Each row holds the token count (``tokens``), the singleton cells (``once``), the remaining cells with their
    counts (``repeated``) and the marginals (``margins``).
    """

    def count_block(_: pa.Table, tokens: np.ndarray) -> Iterator[Columns]:
        for tile, positions in group_indices_by_value(assign_tiles(tokens, grid_size)):
            contexts, words, cells = compute_local_cells(tokens, positions)
            payload = pack_arrays(contexts, words, *_count_in_place(cells))
            yield {
                "row": [tile // grid_size],
                "column": [tile % grid_size],
                "parcel": [payload],
            }

    def merge_counts(
        row: int, column: int, *, counted: list, contexts: list, words: list
    ) -> Columns:
        contexts = unpack(contexts[0])[0]
        words = unpack(words[0])[0]
        # Most cells occur once per block, so only track the excess (count - 1) of the repeated ones.
        cells, excess_counts = [np.zeros(0, np.int64)], []
        for block_contexts, block_words, block_cells, block_counts in map(
            unpack, counted
        ):
            context_idx, word_idx = np.divmod(block_cells, len(block_words))
            cells.append(
                lookup_indices(contexts, block_contexts)[context_idx] * len(words)
                + lookup_indices(words, block_words)[word_idx]
            )
            excess_counts.append(
                (cells[-1][block_counts > 1], block_counts[block_counts > 1] - 1)
            )
        cells = np.concatenate(cells)
        cells, counts = _count_in_place(cells)
        for repeated_cells, excess in excess_counts:
            counts[np.searchsorted(cells, repeated_cells)] += excess
        return {
            "row": [row],
            "column": [column],
            "tokens": [counts.sum()],
            "once": [pack_arrays(cells[counts == 1])],
            "repeated": [pack_arrays(cells[counts > 1], counts[counts > 1])],
            "margins": [compute_marginals(cells, None, len(contexts), len(words))],
        }

    merged = cogroup_and_apply(
        TILE_KEY_COLUMNS,
        merge_counts,
        "row int, column int, tokens long, once binary, repeated binary, margins array<binary>",
        counted=map_blocks(texts, count_block, "row int, column int, parcel binary"),
        contexts=replicate_shards_to_tiles(vocabulary, "row", grid_size),
        words=replicate_shards_to_tiles(vocabulary, "column", grid_size),
    )
    return materialize(merged)


def map_blocks(
    texts: DataFrame,
    func: Callable[[pa.Table, np.ndarray], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each token block. Unlike a loop, this releases each block before building the next."""
    return map_batches(
        texts,
        lambda batches: chain.from_iterable(starmap(func, iter_token_blocks(batches))),
        schema,
    )


def iter_token_blocks(batches: Batches) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the non-text columns and tokens in blocks of about ``BLOCK_TOKENS``, without splitting any text."""
    metadata, tokens = [], []
    for chunk in iter_text_chunks(batches):
        words = split_words(pc.ascii_lower(chunk["text"]))
        hashes = (
            (words.hashes() >> 1).view(np.int64).clip(END_TOKEN + 1, UNKNOWN_TOKEN - 1)
        )
        tokens.append(np.insert(hashes, np.cumsum(words.counts()), END_TOKEN))
        # Copy the columns, since a slice would keep the batch's texts in memory.
        metadata.append(chunk.drop_columns("text").take(np.arange(len(chunk))))
        if sum(map(len, tokens)) >= BLOCK_TOKENS:
            yield _flush_block(metadata, tokens)
    if tokens:
        yield _flush_block(metadata, tokens)


def assign_tiles(tokens: np.ndarray, grid_size: int) -> np.ndarray:
    """Return the tile id of each (context, token) bigram.

    A block ends with ``END_TOKEN``, so rolling the array also gives the first token the correct context.
    """
    shards = (tokens % grid_size).astype(np.int32)
    return np.roll(shards, 1) * grid_size + shards


def group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value with the indices where it occurs. Expects small non-negative integers."""
    values = values.astype(np.min_scalar_type(values.max()))
    order = np.argsort(values, kind="stable")
    return (
        (int(values[idx[0]]), idx)
        for idx in np.split(order, np.flatnonzero(np.diff(values[order])) + 1)
    )


def compute_local_cells(
    tokens: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct contexts and words at ``positions``, and each position's cell id relative to them."""
    contexts, context_idx = np.unique(tokens[positions - 1], return_inverse=True)
    words, word_idx = np.unique(tokens[positions], return_inverse=True)
    return contexts, words, context_idx * len(words) + word_idx


def lookup_indices(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query's index in a sorted array. Missing values map to its trailing ``UNKNOWN_TOKEN``."""
    indices = np.searchsorted(sorted_values, queries)
    return np.where(sorted_values[indices] == queries, indices, len(sorted_values) - 1)


def compute_marginals(
    cells: np.ndarray, weights: np.ndarray | None, n_contexts: int, n_words: int
) -> list[bytes]:
    """Sum the cell weights (1 if ``None``) per context and per word, and pack each result with its axis."""
    marginals = np.bincount(cells // n_words, weights, n_contexts), np.bincount(
        cells % n_words, weights, n_words
    )
    return [pack_arrays([axis], marginal) for axis, marginal in enumerate(marginals)]


def route_marginals_to_shards(tiles: DataFrame) -> DataFrame:
    """Explode each tile's ``margins`` into two rows, keyed by its context shard and its word shard."""
    return tiles.select(
        F.inline(F.arrays_zip(F.array(*TILE_KEY_COLUMNS), "margins")).alias(
            "shard", "parcel"
        )
    )


def replicate_shards_to_tiles(
    shards: DataFrame, axis: str, grid_size: int
) -> DataFrame:
    """Replicate each shard's payload to every tile in its grid row or column."""
    other_axis = "column" if axis == "row" else "row"
    other_index = F.explode(F.sequence(F.lit(0), F.lit(grid_size - 1)))
    return shards.select(
        F.col("shard").alias(axis), other_index.alias(other_axis), "parcel"
    )


def _count_in_place(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values and their counts. Sorts ``values`` in place to avoid a copy."""
    values.sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    return values[is_first[:-1]], np.diff(np.flatnonzero(is_first))


def _flush_block(
    metadata: list[pa.RecordBatch], tokens: list[np.ndarray]
) -> tuple[pa.Table, np.ndarray]:
    release_memory()
    block = pa.Table.from_batches(metadata), np.concatenate(tokens)
    metadata.clear()
    tokens.clear()
    release_memory()
    return block
