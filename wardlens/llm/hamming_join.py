"""Self-join of 64-bit fingerprints within a Hamming radius, using the general pigeonhole principle.

The bits are split into partitions, each with a threshold of at least -1, such that the sum of (threshold + 1)
equals radius + 1. Any two fingerprints within the radius are then within the threshold in at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Every such allocation is exact, so each
fingerprint uses the one with the lowest estimated cost and skips partitions where its value is frequent.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.bits import (
    FINGERPRINT_BITS,
    bit_mask,
    generate_flip_masks,
    unpack_bits,
)
from wardlens.llm.chunks import Batches, Columns, map_batches, sum_counts
from wardlens.sources.scratch import materialize

# Bit width of the value histograms. Bounds the size of the statistics regardless of corpus size.
HISTOGRAM_BITS = 12
# Larger buckets skip pairwise comparison; their fingerprints are linked through midpoints instead.
MAX_BUCKET_SIZE = 128

_BUCKET_KEY_COLUMNS = ["part", "value"]


class BitPartition(NamedTuple):
    """A group of bit positions split into segments, with the relative frequency of each value in each segment."""

    segments: Sequence[np.ndarray]
    shares: np.ndarray
    population: int

    @property
    def bits(self) -> np.ndarray:
        """The bit positions in this partition."""
        return np.concatenate(self.segments)

    def costs(self, bits: np.ndarray, radius: int) -> np.ndarray:
        """Estimate probes plus candidates for each threshold from -1 to ``radius`` and each row of unpacked ``bits``.

        The estimate assumes that the segments are independent.
        """
        candidates = np.zeros((radius + 1, len(bits)))
        candidates[0] = self.population
        for segment, frequencies in zip(self.segments, self.shares):
            values, distance_probs = np.arange(len(frequencies)), np.zeros(
                (radius + 1, len(frequencies))
            )
            for flip_mask in generate_flip_masks(range(len(segment)), radius).tolist():
                distance_probs[flip_mask.bit_count()] += frequencies[values ^ flip_mask]
            distance_probs = distance_probs[:, _segment_values(bits, segment)]
            candidates = np.array(
                [
                    (candidates[: dist + 1] * distance_probs[dist::-1]).sum(axis=0)
                    for dist in range(radius + 1)
                ]
            )
        probes = np.array(
            [[math.comb(len(self.bits), dist)] for dist in range(radius + 1)]
        )
        return np.vstack([np.zeros(len(bits)), np.cumsum(probes + candidates, axis=0)])


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, *, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` edges between the distinct values of a materialized ``fingerprint`` column.

    Every edge is within ``radius``, and any two fingerprints within that distance are connected, either directly
    or, in oversized buckets, through a common neighbour. The connected components are therefore exact, and the
    work per fingerprint stays bounded however dense a cluster is.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")
    partitions = plan_partitions(fingerprints, radius)
    masks = (
        np.array([bit_mask(partition.bits) for partition in partitions], np.uint64)
        .view(np.int64)
        .tolist()
    )
    values = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    index = fingerprints.select(
        F.posexplode(values).alias(*_BUCKET_KEY_COLUMNS), "fingerprint"
    )
    probes = materialize(_generate_probes(fingerprints, partitions, radius))
    hot_buckets = materialize(
        index.groupBy(_BUCKET_KEY_COLUMNS)
        .count()
        .filter(F.col("count") > max_bucket)
        .select(_BUCKET_KEY_COLUMNS)
    )

    def exclude_hot_buckets(entries: DataFrame, alias: str) -> DataFrame:
        return entries.join(
            hot_buckets, _BUCKET_KEY_COLUMNS, "left_anti"
        ).withColumnRenamed("fingerprint", alias)

    src, dst = F.col("src"), F.col("dst")
    candidates = exclude_hot_buckets(probes, "src").join(
        exclude_hot_buckets(index, "dst"), _BUCKET_KEY_COLUMNS
    )
    verified_edges = candidates.filter(
        (src > dst) & (F.bit_count(src.bitwiseXOR(dst)) <= radius)
    ).select(src, dst)
    hot_fingerprints = (
        index.unionByName(probes)
        .join(hot_buckets, _BUCKET_KEY_COLUMNS, "left_semi")
        .select("fingerprint")
        .distinct()
    )
    return verified_edges.unionByName(_find_midpoint_edges(hot_fingerprints, radius))


def plan_partitions(fingerprints: DataFrame, radius: int) -> list[BitPartition]:
    """Group correlated bits into partitions, each roughly wide enough to distinguish the fingerprints."""

    def unpack_batches(batches: Batches) -> Iterator[np.ndarray]:
        return (unpack_bits(batch["fingerprint"].to_numpy()) for batch in batches)

    def count_bit_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for bits in unpack_batches(batches):
            padded = np.column_stack([bits, np.ones(len(bits))])
            yield (padded.T @ padded).astype(np.int64).ravel()

    pair_counts = sum_counts(
        fingerprints, count_bit_pairs, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    n_fingerprints = max(int(pair_counts[FINGERPRINT_BITS, FINGERPRINT_BITS]), 1)
    n_partitions = min(
        max(round(FINGERPRINT_BITS / math.log2(n_fingerprints + 1)), 2), radius + 1
    )
    groups = group_correlated_bits(
        pair_counts[:FINGERPRINT_BITS, :FINGERPRINT_BITS] / n_fingerprints, n_partitions
    )
    segmented_groups = [
        np.array_split(group, math.ceil(len(group) / HISTOGRAM_BITS))
        for group in groups
    ]
    segments = [segment for group in segmented_groups for segment in group]

    def count_segment_values(batches: Batches) -> Iterator[np.ndarray]:
        for bits in unpack_batches(batches):
            values_by_segment = (_segment_values(bits, segment) for segment in segments)
            yield np.concatenate(
                [
                    np.bincount(values, minlength=1 << HISTOGRAM_BITS)
                    for values in values_by_segment
                ]
            )

    histograms = sum_counts(
        fingerprints, count_segment_values, len(segments) << HISTOGRAM_BITS
    ).reshape(len(segments), -1)
    frequencies = np.split(
        histograms / n_fingerprints,
        np.cumsum([len(group) for group in segmented_groups])[:-1],
    )
    return [
        BitPartition(*fields, n_fingerprints)
        for fields in zip(segmented_groups, frequencies)
    ]


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Split the bits into ``n_groups`` equal-sized groups, given the fraction of fingerprints with each bit pair set.

    Each group starts from the most correlated remaining pair and greedily adds the bits most correlated with it.
    This concentrates the skew in a few partitions, which a fingerprint with a frequent value can then skip.
    """
    means = np.diag(cooccurrence)
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlations = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(correlations, 0)
    remaining, groups = list(range(len(means))), []
    for size in map(len, np.array_split(remaining, n_groups)):
        group = [
            remaining.pop(
                correlations[np.ix_(remaining, remaining)].max(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                remaining.pop(
                    correlations[np.ix_(remaining, group)].sum(axis=1).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid thresholds per partition and query, given ``costs[partition, threshold + 1, query]``.

    Uses dynamic programming: ``min_costs[budget]`` is the minimum cost of the partitions processed so far when
    their (threshold + 1) values sum to ``budget``.
    """
    _, n_levels, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(n_levels)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_queries, n_levels - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(n_queries)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _generate_probes(
    fingerprints: DataFrame, partitions: Sequence[BitPartition], radius: int
) -> DataFrame:
    """Return the bucket keys that each fingerprint must probe."""

    def generate_batch_probes(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy()
            bits = unpack_bits(values)
            allocation = allocate_thresholds(
                np.array([partition.costs(bits, radius) for partition in partitions])
            )
            for partition_id, (partition, thresholds) in enumerate(
                zip(partitions, allocation)
            ):
                for threshold in np.unique(thresholds[thresholds >= 0]):
                    selected = values[thresholds == threshold]
                    flip_masks = generate_flip_masks(partition.bits, threshold)
                    masked_values = selected.view(np.uint64) & np.uint64(
                        bit_mask(partition.bits)
                    )
                    yield {
                        "part": np.full(len(selected) * len(flip_masks), partition_id),
                        "value": (masked_values[:, None] ^ flip_masks)
                        .view(np.int64)
                        .ravel(),
                        "fingerprint": np.repeat(selected, len(flip_masks)),
                    }

    return map_batches(
        fingerprints, generate_batch_probes, "part int, value long, fingerprint long"
    )


def _find_midpoint_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges that connect fingerprints through shared midpoints.

    Two fingerprints are within the radius if and only if some midpoint is within half the radius of both.
    All fingerprints around a midpoint are linked to one hub, which is within the radius of each of them. A midpoint
    has no more fingerprints than a fingerprint has midpoints, so window partitions do not grow with the data.
    """
    flip_masks = (
        generate_flip_masks(range(FINGERPRINT_BITS), (radius + 1) // 2)
        .view(np.int64)
        .tolist()
    )
    exploded = fingerprints.withColumn(
        "step", F.explode(F.from_json(F.lit(str(flip_masks)), "array<long>"))
    )
    fingerprint = F.col("fingerprint")
    midpoint_window = Window.partitionBy(fingerprint.bitwiseXOR(F.col("step")))
    hub = F.min(F.when(F.bit_count("step") <= radius // 2, fingerprint)).over(
        midpoint_window
    )
    return exploded.select(fingerprint.alias("src"), hub.alias("dst")).filter(
        F.col("src") != F.col("dst")
    )


def _segment_values(bits: np.ndarray, segment: np.ndarray) -> np.ndarray:
    return bits[:, segment] @ (1 << np.arange(len(segment)))
