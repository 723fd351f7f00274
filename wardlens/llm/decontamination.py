"""Benchmark contamination detection for training documents.

Each text is scanned with a sliding window of the same word count as an item. The window's SimHash is looked up in
a multi-index of the items of that size (Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing",
2012), which returns every item within the Hamming radius. Candidates are then verified by exact weighted-shingle
similarity. Windows whose total benchmark shingle weight is too low for any item are pruned before
fingerprinting, which does not affect recall.

An edit can push a matching window beyond any radius. So if a text contains one of an item's rarest shingles but
has no exact match for it, windows outside the radius that contain enough of the item's weight are also verified.

The benchmark is processed in blocks of bounded size, each in a single shuffle-free pass over the corpus.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from wardlens.llm.bits import (
    FINGERPRINT_BITS,
    bit_mask,
    generate_flip_masks,
    simhash_from_votes,
    unpack_bits,
)
from wardlens.llm.chunks import (
    Batches,
    Columns,
    map_text_to_columns,
    expand_ranges,
    map_batches,
    split_alphanumeric_words,
    iter_text_chunks,
)
from wardlens.llm.corpus import (
    DOC_KEY_COLUMNS,
    select_keyed_texts,
    sanitized_text,
    anti_join_documents,
)
from wardlens.operators.joins import null_safe_join, union_all
from wardlens.operators.ordered import sort_within_groups
from wardlens.session import create_local_dataframe
from wardlens.sources.scratch import materialize

# Fingerprints are split into enough blocks that any pair within the search radius has a block that differs in
# at most this many bits.
BLOCK_RADIUS = 2
# Approximate memory overhead of an item's index entries, expressed as a number of words.
INDEX_WORDS_PER_ITEM = 64
WINDOW_BATCH_SIZE = 2048
# Index lookup radius when none is configured. It only splits the work between the index and the fallback
# search, and does not affect recall.
INDEX_RADIUS = 14

_SHINGLE_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MATCHES_SCHEMA = "doc_id long, text_hash long, item_id long, first_word long, n_words long, distance int, similarity double"


class SearchConfig(NamedTuple):
    """Match criteria and the number of benchmark words a task holds at once (plus at most one longer item).

    Fingerprints are computed over single words, so an edit affects them far less than it affects the similarity.
    Matching depends only on similarity unless ``radius`` is set, which also limits the Hamming distance.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int | None = None
    words_per_pass: int = 1 << 20


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the original rows of ``docs`` for which ``find_contamination`` finds no match."""
    return anti_join_documents(docs, find_contamination(docs, benchmark, config))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return one row for each row of ``docs`` and each ``benchmark`` item (``item_id``, ``text``) it contains.

    The output has the document key, ``item_id``, and the best window's ``first_word`` (zero-based), ``n_words``,
    Hamming ``distance`` and ``similarity``. Ties go to the earliest window. Words are lowercase runs of letters and
    digits. Similarity is the fraction of the item's shingle weight found in the window, counting repeats. Shingles
    shared by more items have lower weights, so a common question template contributes little.

    Null and empty texts, and items shorter than a shingle, never match. A document shorter than an item is treated
    as one window, and long documents are searched in full. Items are deduplicated, duplicate documents are each
    reported, and null ids are preserved. If either input is empty, so is the result. Other columns are ignored.
    """
    if (
        config.shingle_words < 1
        or not 0 < config.min_similarity <= 1
        or not 0 <= (config.radius or 0) <= FINGERPRINT_BITS
    ):
        raise ValueError(f"not a possible search: {config}")
    shingles = _build_weighted_shingles(benchmark, config)
    matches = [
        create_local_dataframe(docs.sparkSession, [], DataType.fromDDL(_MATCHES_SCHEMA))
    ]
    for (pass_id,) in sorted(shingles.select("pass").distinct().collect()):
        index = ItemIndex(shingles.filter(F.col("pass") == pass_id).toArrow(), config)
        matches.append(
            materialize(
                map_batches(select_keyed_texts(docs), index.find_in, _MATCHES_SCHEMA)
            )
        )
    return union_all(matches)


class MultiIndex:
    """Multi-index hash tables for Hamming radius search.

    In each block, a fingerprint is indexed under every value within the per-block radius of its own.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        blocks = np.array_split(
            np.arange(FINGERPRINT_BITS), radius // (BLOCK_RADIUS + 1) + 1
        )
        for block in blocks:
            mask = np.uint64(bit_mask(block))
            flip_masks = generate_flip_masks(block, radius // len(blocks))
            keys = ((fingerprints & mask)[:, None] ^ flip_masks).ravel()
            order = np.argsort(keys)
            self._tables.append(
                (mask, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    def within_radius(self, queries: np.ndarray) -> set[tuple[int, int, int]]:
        """Return (query index, fingerprint index, Hamming distance) for every pair within the radius."""
        pairs = set()
        for mask, keys, postings in self._tables:
            query_keys = queries & mask
            query_idx, entries = expand_ranges(
                np.searchsorted(keys, query_keys),
                np.searchsorted(keys, query_keys, "right"),
            )
            distances = np.bitwise_count(
                queries[query_idx] ^ self._fingerprints[postings[entries]]
            )
            in_radius = distances <= self._radius
            pairs.update(
                zip(
                    query_idx[in_radius].tolist(),
                    postings[entries[in_radius]].tolist(),
                    distances[in_radius].tolist(),
                )
            )
        return pairs


class ItemIndex:
    """Search index over the benchmark items of one pass, with their shingles and a multi-index per item size."""

    def __init__(self, shingles: pa.Table, config: SearchConfig):
        shingles = shingles.sort_by([("item", "ascending"), ("shingle", "ascending")])
        _, starts = np.unique(shingles["item"].to_numpy(), return_index=True)
        items = shingles.take(starts)
        self._search = config
        self._ids = items["item_id"].to_pylist()
        self._bounds = np.append(starts, len(shingles))
        self._shingles, self._counts, self._weights = (
            shingles[name].to_numpy() for name in ("shingle", "n", "weight")
        )
        self._totals = np.add.reduceat(self._counts * self._weights, starts)
        self._known, first_idx = np.unique(self._shingles, return_index=True)
        self._known_weights = self._weights[first_idx]
        sizes = items["n_words"].to_numpy()
        fingerprints = items["fingerprint"].to_numpy().view(np.uint64)
        self._sizes = sizes
        self._fingerprints = fingerprints
        self._radius = INDEX_RADIUS if config.radius is None else config.radius
        self._least_share = config.min_similarity * (1 - 1e-6)
        self._key_items, self._key_bounds = self._key_shingles()
        self._by_size = {
            int(size): (
                np.flatnonzero(sizes == size),
                MultiIndex(fingerprints[sizes == size], self._radius),
            )
            for size in np.unique(sizes)
        }

    def find_in(self, batches: Batches) -> Iterator[Columns]:
        """Yield the best verified window for each matching (text, item) pair."""
        for chunk in iter_text_chunks(batches):
            words = split_alphanumeric_words(chunk["text"])
            hashes = words.hashes()
            offsets = np.append(0, np.cumsum(words.counts()))
            shingles = _hash_shingles(hashes, self._search.shingle_words)
            hits, shingle_ids = self._hits(shingles, offsets)
            best = {}
            self._verify(
                self._near_windows(hashes, offsets, hits, shingle_ids),
                shingles,
                words.rows,
                offsets,
                best,
            )
            if self._search.radius is None:
                exact_pairs = {
                    pair for pair, (similarity, *_) in best.items() if similarity == 1
                }
                fallback_windows = self._far_windows(
                    hashes, offsets, hits, shingle_ids, exact_pairs
                )
                self._verify(fallback_windows, shingles, words.rows, offsets, best)
            if best:
                matches = dict(
                    zip(
                        ("similarity", "first_word", "item_id", "n_words", "distance"),
                        zip(*best.values()),
                    )
                )
                yield {
                    **matches,
                    **{
                        name: chunk[name].take([row for row, _ in best])
                        for name in DOC_KEY_COLUMNS
                    },
                }

    def _verify(
        self,
        windows: Iterator[tuple],
        shingles: np.ndarray,
        rows: np.ndarray,
        offsets: np.ndarray,
        best: dict,
    ) -> None:
        """Update ``best`` in place with the most similar match per (row, item). Ties go to the earliest window."""
        for item, start, end, distance in windows:
            row = rows[start]
            first_word = start - offsets[rows[start]]
            similarity = self._similarity(
                item, shingles[start : end - self._search.shingle_words + 1]
            )
            best_similarity, best_first_word, *_ = best.get(
                (row, item), (self._search.min_similarity, np.inf)
            )
            if (similarity, -first_word) > (best_similarity, -best_first_word):
                best[row, item] = (
                    similarity,
                    first_word,
                    self._ids[item],
                    end - start,
                    distance,
                )

    def _hits(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of benchmark shingles in the texts, and their indices in ``_known``."""
        shingle_ids = np.minimum(
            np.searchsorted(self._known, shingles), len(self._known) - 1
        )
        hits = np.flatnonzero(self._known[shingle_ids] == shingles)
        hits = hits[
            hits + self._search.shingle_words
            <= offsets[np.searchsorted(offsets, hits, "right")]
        ]
        return hits, shingle_ids[hits]

    def _near_windows(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        hits: np.ndarray,
        shingle_ids: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield (item, start, end, distance) for candidate windows within the radius of an item."""
        weights = self._known_weights[shingle_ids]
        for size, (items, index) in self._by_size.items():
            for starts, ends in self._heavy_windows(
                offsets, hits, weights, size, self._totals[items].min()
            ):
                for window, item_idx, distance in index.within_radius(
                    compute_window_fingerprints(hashes, starts, ends)
                ):
                    yield items[item_idx], starts[window], ends[window], distance

    def _far_windows(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        hits: np.ndarray,
        shingle_ids: np.ndarray,
        exact_pairs: set[tuple],
    ) -> Iterator[tuple]:
        """Yield (item, start, end, distance) for candidate windows outside the radius.

        Skips the (row, item) pairs in ``exact_pairs``, which already have an exact match.
        """
        rows = np.searchsorted(offsets, hits, "right") - 1
        weights = self._known_weights[shingle_ids]
        hit_offsets = np.searchsorted(hits, offsets)
        text_weights = np.bincount(rows, weights)
        text_idx, present_ids = np.divmod(np.unique(rows << 32 | shingle_ids), 1 << 32)
        query_idx, posting_idx = expand_ranges(
            self._key_bounds[present_ids], self._key_bounds[present_ids + 1]
        )
        text_idx = text_idx[query_idx]
        items = self._key_items[posting_idx]
        is_candidate = text_weights[text_idx] >= self._least_share * self._totals[items]
        for row, item in (
            set(zip(text_idx[is_candidate].tolist(), items[is_candidate].tolist()))
            - exact_pairs
        ):
            hit_idx = np.arange(*hit_offsets[row : row + 2])
            hit_idx = hit_idx[
                np.isin(
                    self._known[shingle_ids[hit_idx]],
                    self._shingles[slice(*self._bounds[item : item + 2])],
                )
            ]
            size = self._sizes[item]
            item_weight = self._totals[item]
            for starts, ends in self._heavy_windows(
                offsets, hits[hit_idx], weights[hit_idx], size, item_weight
            ):
                distances = np.bitwise_count(
                    compute_window_fingerprints(hashes, starts, ends)
                    ^ self._fingerprints[item]
                )
                for window in np.flatnonzero(distances > self._radius):
                    yield item, starts[window], ends[window], int(distances[window])

    def _heavy_windows(
        self,
        offsets: np.ndarray,
        hits: np.ndarray,
        weights: np.ndarray,
        size: int,
        item_weight: float,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (starts, ends) for windows with enough hit weight to match an item of ``item_weight``."""
        next_rows = np.searchsorted(offsets, hits, "right")
        text_start = offsets[next_rows - 1]
        text_end = offsets[next_rows]
        prefix_sums = np.append(0, np.cumsum(weights))
        # Windows are grouped by their first hit and must include the hit at which the weight reaches the threshold.
        threshold_idx = np.searchsorted(
            prefix_sums[1:], prefix_sums[:-1] + self._least_share * item_weight
        )
        min_end = (
            np.append(hits, offsets[-1] + size)[threshold_idx]
            + self._search.shingle_words
        )
        min_start = np.maximum.reduce(
            [min_end - size, np.append(0, hits + 1)[:-1], text_start]
        )
        max_start = np.minimum(hits, np.maximum(text_end - size, text_start))
        first_hits, starts = expand_ranges(min_start, max_start + 1)
        ends = np.minimum(starts + size, text_end[first_hits])
        for i in range(0, len(starts), WINDOW_BATCH_SIZE):
            yield starts[i : i + WINDOW_BATCH_SIZE], ends[i : i + WINDOW_BATCH_SIZE]

    def _key_shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """Build an inverted index from shingles to items, and return its posting lists and their offsets.

        Uses prefix filtering: each item is indexed under its rarest shingles, until their combined weight
        exceeds the weight a match is allowed to miss.
        """
        items = np.repeat(np.arange(len(self._ids)), np.diff(self._bounds))
        order = np.lexsort((-self._weights, items))
        prefix_sums = np.append(0, np.cumsum((self._counts * self._weights)[order]))
        is_key = (
            prefix_sums[:-1] - prefix_sums[self._bounds[items]]
            <= (1 - self._least_share) * self._totals[items]
        )
        shingle_ids = np.searchsorted(self._known, self._shingles[order][is_key])
        id_order = np.argsort(shingle_ids)
        return items[is_key][id_order], np.searchsorted(
            shingle_ids[id_order], np.arange(len(self._known) + 1)
        )

    def _similarity(self, item: int, window: np.ndarray) -> float:
        span = slice(*self._bounds[item : item + 2])
        window = np.sort(window)
        counts = np.searchsorted(
            window, self._shingles[span], "right"
        ) - np.searchsorted(window, self._shingles[span])
        return round(
            float(
                np.minimum(counts, self._counts[span])
                @ self._weights[span]
                / self._totals[item]
            ),
            12,
        )


def compute_window_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute the SimHash of each range of word hashes. Ranges must be ascending; overlaps share prefix sums."""
    _, covered = expand_ranges(np.maximum(starts, np.append(0, ends[:-1])), ends)
    prefix_sums = np.zeros((len(covered) + 1, FINGERPRINT_BITS), np.int32)
    np.cumsum(unpack_bits(hashes[covered]), axis=0, dtype=np.int32, out=prefix_sums[1:])
    start_idx = np.searchsorted(covered, starts)
    return simhash_from_votes(
        prefix_sums[start_idx + ends - starts] - prefix_sums[start_idx], ends - starts
    )


def _build_weighted_shingles(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Materialize one row per item and distinct shingle, with its weight and the item's search ``pass``."""

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        words = split_alphanumeric_words(chunk["text"])
        hashes, sizes = words.hashes(), words.counts()
        ends = np.cumsum(sizes)
        return {
            "n_words": sizes,
            "fingerprint": compute_window_fingerprints(hashes, ends - sizes, ends).view(
                np.int64
            ),
            "shingles": [
                _hash_shingles(item_hashes, config.shingle_words)
                for item_hashes in np.split(hashes, ends[:-1])
            ],
        }

    texts = benchmark.select(F.col("item_id").cast("long"), sanitized_text()).distinct()
    feature_schema = "n_words long, fingerprint long, shingles array<long>"
    features = map_text_to_columns(
        texts.withColumn("text_hash", F.xxhash64("text")),
        extract_features,
        feature_schema,
    )
    items = materialize(features.filter(F.col("n_words") >= config.shingle_words))
    # The cumulative item size serves as each item's surrogate key and determines its pass.
    keyed = (
        sort_within_groups(items, [], ["item_id", "text_hash"])
        .accumulate(item=F.col("n_words") + INDEX_WORDS_PER_ITEM)
        .rows
    )
    exploded = keyed.select(
        "item",
        "item_id",
        "n_words",
        "fingerprint",
        F.explode("shingles").alias("shingle"),
    )
    counts = exploded.groupBy(exploded.columns).agg(F.count("*").alias("n"))
    by_shingle = items.select(
        F.explode(F.array_distinct("shingles")).alias("shingle")
    ).groupBy("shingle")
    weights = by_shingle.agg(F.log1p(items.count() / F.count("*")).alias("weight"))
    weighted = null_safe_join(counts, weights, ["shingle"])
    return materialize(
        weighted.withColumn("pass", F.floor(F.col("item") / config.words_per_pass))
    )


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = (
            shingles * _SHINGLE_MULTIPLIER + hashes[offset : offset + len(shingles)]
        )
    return shingles.view(np.int64)
