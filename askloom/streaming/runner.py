"""Shared streaming helpers for deduplication and running queries with the available-now trigger."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_arrivals(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how late a duplicate arrives.

    Streaming deduplication has no partial aggregation, so all duplicates of a hot key would go to one
    task. To limit this skew, each Arrow batch is deduplicated map-side before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])
            for batch in batches
        )

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_available_now(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each available micro-batch, checkpointing under ``path``."""

    def process_cached_batch(batch: DataFrame, batch_id: int) -> None:
        # Materializing the whole batch commits the state of upstream operators, even when its output is
        # already written, and gives the planner accurate size statistics for choosing join strategies.
        batch.persist().count()
        try:
            process_batch(batch, batch_id)
        finally:
            batch.unpersist()

    (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_cached_batch)
        .option("checkpointLocation", f"{path}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
