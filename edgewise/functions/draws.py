"""Deterministic hash-based sampling. Results depend only on the key and seed, not on partitioning or row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

RESOLUTION = 1 << 40


def random_bucket(num_buckets: int, seed: int, *key_cols: Column | str) -> Column:
    """Hash the key to a uniformly distributed bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(lit(seed), *key_cols), lit(num_buckets))


def bernoulli_trial(probability: float, seed: int, *key_cols: Column | str) -> Column:
    """Return a boolean column that is true with the given probability."""
    if not 0 <= probability <= 1:
        raise ValueError(f"a probability lies between 0 and 1, not at {probability}")
    return random_bucket(RESOLUTION, seed, *key_cols) < int(probability * RESOLUTION)
