"""Seeded random columns that do not depend on partitioning.

Spark's ``rand`` changes with the number of partitions. These values are derived from a hash of the
seed, a random stream name and the row key, so they are reproducible across tasks, retries and tables.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.columns import bucketize

# Maximum integer width that a double still represents exactly after adding 0.5.
_BITS = 52


@dataclass(frozen=True)
class RandomColumnGenerator:
    """Generate deterministic random values from the ``key`` column. Each ``name`` is an independent stream."""

    seed: int
    key: str

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Sample a double uniformly between ``low`` and ``high``, exclusive."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self.seed}/{self.key}/{name}"), self.key), 64 - _BITS
        )
        return (bits + 0.5) * ((high - low) / 2**_BITS) + low

    def randint(self, name: str, low: int | Column, high: int | Column) -> Column:
        """Sample an integer between ``low`` and ``high``, inclusive."""
        return (F.floor(self.uniform(name) * (high - low + 1)) + low).cast("int")

    def choice(self, name: str, options: Sequence[object]) -> Column:
        """Sample one of ``options``. The same ``name`` selects the same index from lists of equal length."""
        return F.get(F.lit(list(options)), self.randint(name, 0, len(options) - 1))

    def weighted_choice(self, name: str, weights: Mapping[object, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        *bounds, total_weight = accumulate(weights.values())
        return bucketize(self.uniform(name, 0, total_weight), bounds, list(weights))

    def gaussian(self, name: str, mean: float, stddev: float) -> Column:
        """Sample a normally distributed double using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log(self.uniform(f"{name}/radius")))
        return (
            radius * F.cos(self.uniform(f"{name}/angle", 0, math.tau)) * stddev + mean
        )

    def random_date(
        self, name: str, start: date | Column, end: date | Column
    ) -> Column:
        """Sample a date between ``start`` and ``end``, inclusive."""
        return F.date_add(
            F.lit(start), self.randint(name, 0, F.datediff(F.lit(end), F.lit(start)))
        )
