"""Bitwise operations on arrays of 64-bit fingerprints."""

import itertools
from collections.abc import Iterable

import numpy as np

FINGERPRINT_BITS = 64


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        np.ascontiguousarray(values).view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def simhash_from_votes(votes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Compute the SimHash of each row of ``votes``. A bit is set if more than half of the row's hashes set it."""
    return np.packbits((2 * votes > n_hashes[:, None]).ravel(), bitorder="little").view(
        np.uint64
    )


def bit_mask(positions: Iterable[int]) -> int:
    """Return an integer with the bits at ``positions`` set."""
    return sum(1 << int(position) for position in positions)


def generate_flip_masks(positions: Iterable[int], max_flips: int) -> np.ndarray:
    """Return all masks that flip at most ``max_flips`` of the given bits, fewest flips first.

    The result is empty if ``max_flips`` is negative.
    """
    positions = list(positions)
    subsets = itertools.chain.from_iterable(
        itertools.combinations(positions, count) for count in range(max_flips + 1)
    )
    return np.array([bit_mask(bits) for bits in subsets], np.uint64)
