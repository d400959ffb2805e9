"""Deterministic, hash-based alternatives to random numbers.

A row's value depends only on its key and the seed, so it is stable across repartitioning, task
retries and new data, and any engine with MD5 can reproduce it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(seed: int, *keys: Column) -> Column:
    """Return the hex MD5 of ``seed:key:key...``. Sorting by it gives a pseudorandom order."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *(key.cast("string") for key in keys))
    )


def seeded_percentile(seed: int, key: Column) -> Column:
    """Hash ``key`` into a bucket from 0 to 99 using the first 32 bits of its digest."""
    return (
        F.conv(F.substring(seeded_digest(seed, key), 1, 8), 16, 10).cast("bigint") % 100
    )
