"""Deterministic, hash-based random number generation."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate pseudorandom values by hashing a purpose, a seed and a row's key columns.

    Unlike ``rand``, the values do not depend on partitioning or row order, so reruns, task retries and
    replayed micro-batches give identical results. Different purposes, seeds or keys give independent values.
    """

    purpose: str
    seed: int | str

    def bits(self, *keys: ColumnOrName) -> Column:
        """Return 64 random bits, usable as a sort key for random ordering."""
        return F.xxhash64(F.lit(f"{self.purpose}/{self.seed}"), *keys)

    def uniform(self, *keys: ColumnOrName) -> Column:
        """Return a uniform random value in [0, 1)."""
        return F.shiftrightunsigned(self.bits(*keys), 11) / float(2**53)

    def below(self, bound: Column | int, *keys: ColumnOrName) -> Column:
        """Return a random integer in ``[0, bound)``, or null if ``bound`` is 0."""
        return F.try_mod(F.shiftrightunsigned(self.bits(*keys), 1), F.lit(bound))

    def between(
        self, low: Column | int, high: Column | int, *keys: ColumnOrName
    ) -> Column:
        """Return a random 32-bit integer between ``low`` and ``high``, inclusive."""
        return (low + self.below(high - low + 1, *keys)).cast("int")
