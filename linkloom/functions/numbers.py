"""Rank arithmetic and deterministic pseudo-random numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftrightunsigned, when, xxhash64

DEFAULT_RESET_PROB = 0.15


def damped_rank(total: Column, reset_prob: float = DEFAULT_RESET_PROB) -> Column:
    """Apply damping to a vertex's summed contributions, without normalizing by vertex count."""
    return reset_prob + (1.0 - reset_prob) * total


def truncated_mean(total: Column, count: Column) -> Column:
    """Return the integer quotient as a double (7 / 2 gives 3.0), or null if ``count`` is 0."""
    return when(count > 0, call_function("div", total, count)).cast("double")


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Return a pseudo-random 64-bit hash that is deterministic across task retries.

    For a single bigint column the hash is a permutation, so distinct ids never collide.
    """
    return xxhash64(lit(seed), *columns)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic uniform value in [0, 1) derived from the columns."""
    return shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(1 << 53)
