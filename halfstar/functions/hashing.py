"""Pseudo-random numbers hashed from row values, so they are deterministic across retries and reruns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def salted_md5(salt: str, key_col: str) -> Column:
    """Return the MD5 hex digest of the salt followed by the key, which other engines can reproduce."""
    return F.md5(F.concat(F.lit(salt), F.col(key_col).cast("string")))


def md5_number(salt: str, key_col: str, digits: int = 8) -> Column:
    """Convert the leading hex digits of ``salted_md5`` to an integer below ``16 ** digits``."""
    return F.conv(F.substring(salted_md5(salt, key_col), 1, digits), 16, 10).cast(
        "bigint"
    )


def hashed_fold(key_col: str, n_folds: int = 5, seed: int = 1) -> Column:
    """Assign a zero-based fold by hashing the key."""
    return (md5_number(f"fold:{seed}:", key_col) % n_folds).cast("int")


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and keys to a double uniformly distributed over [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11) / float(2**53)
