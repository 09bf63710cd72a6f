"""Hashes that stand in for randomness and for long texts.

A draw made from a row's key is the same on every cluster, in every row order and after every retry.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from askloom.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 15
SPLIT_BUCKETS = 10_000


def digest(text: ColumnOrName) -> Column:
    """A 32-byte SHA-256 that can be shuffled and compared in place of the text; null for null."""
    return F.unhex(F.sha2(text, 256))


def split_bucket(key: ColumnOrName, seed: int) -> Column:
    """A bucket below ``SPLIT_BUCKETS`` from the MD5 of ``<seed>:<key>``, reproducible in any tool."""
    salted = F.concat(F.lit(f"{seed}:"), as_column(key).cast("string"))
    return (
        F.conv(F.substring(F.md5(salted), 1, 8), 16, 10).cast("bigint") % SPLIT_BUCKETS
    )


def uniform_hash(seed: int, *keys: ColumnOrName) -> Column:
    """A number in [0, 1) that is uniform over keys and fixed for each."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 11) / float(2**53)
