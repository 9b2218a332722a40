"""Deterministic pseudo-random values derived from a row's key and a seed.

``rand``, ``sample`` and ``randomSplit`` depend on partitioning and row order, so a different cluster size
or a task retry can move a row from the test set into the training set. Hashing the key avoids this.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_draw(*key_cols: Column | str, seed: int, purpose: str) -> Column:
    """Return a uniform value in [0, 1) per key. Each ``purpose`` gives an independent draw."""
    key_hash = F.xxhash64(F.lit(f"{purpose}/{seed}"), *key_cols)
    return F.shiftrightunsigned(key_hash, 11) / float(2**53)
