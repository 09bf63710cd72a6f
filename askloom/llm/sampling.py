"""Fold assignment and size-bounded sampling of training data."""

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.session import get_task_slots

MAX_LABELS = 1_000
_TIERS_PER_HALVING = 8
_MAX_TIERS = 53 * _TIERS_PER_HALVING + 1


def in_fold(id_col: str, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def bounded_sample(examples: DataFrame, label_col: str, max_bytes: int) -> DataFrame:
    """Sample distinct ``(label, text)`` rows totalling at most ``max_bytes`` of text, split evenly across labels.

    Texts are hashed into tiers of geometrically decreasing size, so some tiers are small enough at any
    table size. One pass computes the tier sizes, then each label takes the tiers that fit its byte budget.
    The limit is exceeded only when none of a label's tiers fit, in which case its smallest tier is used.
    Rows with a null label or a null or empty text are dropped. Raises ``ValueError`` for more than ``MAX_LABELS`` labels.
    """
    tier = F.floor(-_TIERS_PER_HALVING * F.log2(1 - uniform_hash(DEFAULT_SEED, "text")))
    tiered = examples.select(label_col, "text", tier.alias("tier")).filter(
        F.col(label_col).isNotNull() & (F.col("text") != "")
    )
    tier_sizes = tiered.groupBy(label_col, "tier").agg(
        F.sum(F.octet_length("text")).alias("bytes")
    )
    tiers = (
        tier_sizes.orderBy("bytes", "tier").limit(MAX_LABELS * _MAX_TIERS + 1).toArrow()
    )
    n_labels = len(tiers[label_col].unique())
    if n_labels > MAX_LABELS:
        raise ValueError(f"The column {label_col} has more than {MAX_LABELS} values.")

    cumulative_bytes, is_selected = Counter(), []
    for label, size in zip(
        tiers[label_col].to_pylist(), tiers["bytes"].to_pylist(), strict=True
    ):
        is_selected.append(
            not cumulative_bytes[label]
            or cumulative_bytes[label] + size <= max_bytes / n_labels
        )
        cumulative_bytes[label] += size
    spark = examples.sparkSession
    selected_tiers = spark.createDataFrame(
        tiers.filter(pa.array(is_selected, pa.bool_())).combine_chunks()
    )
    sample = tiered.join(
        F.broadcast(selected_tiers), [label_col, "tier"], "left_semi"
    ).select(label_col, "text")
    return sample.distinct().repartition(get_task_slots(spark))
