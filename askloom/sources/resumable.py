"""Expensive per-row computation, checkpointed in batches so that an interruption loses only the current batch."""

import time
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.limits import get_size_limit
from askloom.session import materialize_with_metrics
from askloom.sources.folders import BatchLog, write_version


def _iter_adaptive_batches(
    rows: DataFrame, n_rows: int, key: str, path: str
) -> Iterator[DataFrame]:
    """Yield rows in batches, sizing each by how long the caller took to process the previous one.

    The batch size at most doubles, so an interruption never loses much more work than is already saved.
    Batches are ranges of a persisted, sorted hash column, so reading one does not scan the others.
    """
    fraction = get_size_limit(rows, "firstInstalment") / max(n_rows, 1)
    if fraction >= 1:
        yield from [rows] if n_rows else []
        return
    staged = write_version(
        rows.withColumn("_lot", uniform_hash(DEFAULT_SEED, key)).orderBy("_lot"), path
    )
    offset = 0.0
    while offset < 1:
        start_time = time.monotonic()
        yield staged.filter(
            (F.col("_lot") >= offset) & (F.col("_lot") < offset + fraction)
        ).drop("_lot")
        growth_factor = min(
            get_size_limit(rows, "secondsPerInstalment")
            / (time.monotonic() - start_time),
            2,
        )
        offset = offset + fraction
        fraction = max(fraction * growth_factor, 1 / n_rows)


def compute_resumably(
    rows: DataFrame,
    key: str,
    compute_fn: Callable[[DataFrame], DataFrame],
    schema: str,
    path: str,
) -> DataFrame:
    """Apply ``compute_fn`` to rows with no successful result under ``path`` yet, and return every row's result.

    ``key`` must be unique in ``rows`` and must change whenever any input to the result changes.
    ``compute_fn`` returns one row of ``schema`` per key, with a null ``error`` on success. Rows that failed
    in an earlier run are retried.
    """
    results = BatchLog(
        rows.sparkSession, f"{path}/results", f"{schema}, attempt bigint"
    )
    next_batch_id = max(results.batches(), default=-1) + 1
    succeeded = results.read().filter(F.col("error").isNull())
    pending, n_pending = materialize_with_metrics(
        rows.join(succeeded, key, "left_anti") if next_batch_id else rows
    )
    for batch_id, batch in enumerate(
        _iter_adaptive_batches(pending, n_pending, key, f"{path}/pending"),
        start=next_batch_id,
    ):
        results.append(
            compute_fn(batch).withColumn("attempt", F.lit(batch_id).cast("bigint")),
            batch_id,
        )
    if not next_batch_id:
        return results.read().drop("attempt")
    attempts = results.read().join(rows, key, "left_semi")
    return (
        attempts.groupBy(key)
        .agg(F.max_by(F.struct("*"), "attempt").alias("last"))
        .select("last.*")
        .drop("attempt")
    )
