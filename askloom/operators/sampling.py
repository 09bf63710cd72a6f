"""Deterministic, hash-based sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import uniform_hash
from askloom.operators.skew import top_n_per_group
from askloom.session import materialize_with_metrics

THRESHOLD_GROWTH_FACTOR = 16


def sample_distinct(
    df: DataFrame, n: int, seed: int, expected_rows: int, eligible: Column | None = None
) -> DataFrame:
    """Sample the ``n`` distinct ``eligible`` rows with the lowest hash (``lot``), or all of them if there are fewer.

    Duplicates do not affect the sample. Only rows whose hash is below a threshold are checked for eligibility
    and shuffled, and the threshold is raised until ``n`` rows qualify. ``expected_rows`` sets the initial
    threshold and does not affect the result.
    """
    hashed = df.withColumn("lot", uniform_hash(seed, *df.columns))
    eligible = F.lit(True) if eligible is None else eligible
    threshold = THRESHOLD_GROWTH_FACTOR * n / max(expected_rows, 1)
    while True:
        candidates = hashed.filter((F.col("lot") < threshold) & eligible).distinct()
        bottom_n = candidates.orderBy("lot", *df.columns).limit(n)
        sampled, n_sampled = materialize_with_metrics(bottom_n)
        if n_sampled == n or threshold >= 1:
            return sampled
        threshold *= THRESHOLD_GROWTH_FACTOR


def sample_sets(df: DataFrame, key: str, n: int, sets: int, seed: int) -> DataFrame:
    """Draw ``sets`` independent samples of ``n`` rows without replacement, with 1-based ``set_no`` and ``demo_no``."""
    replicated = df.withColumn(
        "set_no", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(sets)))
    )
    return top_n_per_group(
        replicated, ["set_no"], [uniform_hash(seed, "set_no", key), key], n, "demo_no"
    )
