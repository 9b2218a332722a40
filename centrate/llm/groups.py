"""Salted joins that attach group aggregates to each row when group sizes are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "salt"
SALT_MASK = "salt_mask"

# One salt per bit of the mask that tracks which salts occur in a group.
_NUM_SALTS = 64


def compute_salt(salt_by: Column | str) -> Column:
    """Assign each row a salt by hashing ``salt_by``."""
    return F.hash(salt_by).bitwiseAND(_NUM_SALTS - 1)


def salt_mask() -> Column:
    """Aggregate the salts present in a group into a bitmask."""
    return F.expr(f"bit_or(shiftleft(1L, {SALT}))").alias(SALT_MASK)


def explode_salts(groups_df: DataFrame) -> DataFrame:
    """Emit one row per salt present in each group, so small groups are not replicated unnecessarily."""
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda salt: F.bit_get(F.col(SALT_MASK), salt) == 1,
    )
    return groups_df.withColumn(SALT, F.explode(used_salts)).drop(SALT_MASK)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    salt_by: Column | str,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only groups that satisfy ``having``. Keys must not be null.

    A window function would send an entire group to one task. Instead, each task partially aggregates before the
    shuffle, and the results are joined back on key and salt. Adaptive query execution can split that join further.
    """
    salted_df = df.withColumn(SALT, compute_salt(salt_by))
    groups_df = salted_df.groupBy(*keys).agg(*agg_exprs, salt_mask())
    return salted_df.join(
        explode_salts(groups_df if having is None else groups_df.where(having)),
        [*keys, SALT],
    ).drop(SALT)
