"""Repeatable per-key randomness.

Seeded ``sample`` and ``randomSplit`` depend on how rows are partitioned, so
the same record can land on different sides in two runs. These helpers
derive a uniform number from the key and a salt alone: the first eight hex
digits of ``md5('<salt>:<key>')`` read as an unsigned 32-bit integer. Rows
that share a key always get the same value, whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2 ** 32)


def key_hash32(key: Column, salt: str) -> Column:
    """Unsigned 32-bit hash of ``'<salt>:<key>'`` as a bigint."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_uniform(key: Column, salt: str) -> Column:
    """Uniform double in [0, 1) determined by key and salt."""
    return key_hash32(key, salt) / F.lit(TWO_POW_32)


def held_out(key: Column, seed: int = 42, holdout_share: float = 0.2) -> Column:
    """True for the holdout share of keys, decided by md5 of ``'<seed>:<key>'``."""
    return key_uniform(key, str(seed)) < F.lit(holdout_share)


def fold_of(key: Column, folds: int = 5, seed: int = 42) -> Column:
    """Fold number in ``0..folds-1``; all rows of one key share a fold."""
    return F.pmod(key_hash32(key, str(seed)), F.lit(folds)).cast("int")


def sample_salt(seed: int) -> str:
    """Salt for profiling samples, distinct from the split salt so a sample
    does not sit inside the holdout."""
    return f"sample-{seed}"
