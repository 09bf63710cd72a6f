"""A merge-on-read upsert sink for streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askloom.operators.skew import KeySet
from askloom.session import materialize_with_metrics
from askloom.sources.folders import BatchLog

COMPACT_AFTER_BATCHES = 16
COMPACTION_RATIO = 0.1
# Up to this many keys are pushed down as an IN filter, so Parquet can skip the rest of a sorted snapshot.
MAX_PUSHDOWN_KEYS = 200
# Write versions increase monotonically. Batches use multiples of this value; amendments use those in between.
_VERSIONS_PER_BATCH = 1_000_000


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    The latest write wins for each key. A read merges the latest snapshot with the deltas written since.
    Every ``compact_after`` batches, the deltas are compacted into a new snapshot if they have reached a
    tenth of the current snapshot's row count, so a large table is not rewritten for a few changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACT_AFTER_BATCHES,
    ):
        self.keys = list(keys)
        self.compact_after = compact_after
        self.snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self.upserts = BatchLog(spark, f"{path}/upserts", f"{schema}, write_no bigint")
        self.columns = self.snapshots.schema.names

    def is_started(self) -> bool:
        """Return whether any snapshot or delta has been written."""
        return any(self._live_folders())

    def start_from(self, df: DataFrame) -> None:
        """Write ``df`` as the initial snapshot, before batch 0."""
        self.snapshots.append(df.sortWithinPartitions(self.keys), 0)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has already been upserted."""
        return (batch_id + 1) * _VERSIONS_PER_BATCH in self.upserts.batches()

    def _write(self, df: DataFrame, version: int) -> None:
        self.upserts.append(
            df.withColumn("write_no", F.lit(version).cast("bigint")), version
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have unique keys. Replaying a batch is idempotent."""
        self._write(df, (batch_id + 1) * _VERSIONS_PER_BATCH)
        if (batch_id + 1) % self.compact_after == 0:
            snapshot_dirs, delta_dirs = self._live_folders()
            n_snapshot_rows = self.snapshots.read_folders(snapshot_dirs).count()
            if (
                self.upserts.read_folders(delta_dirs).count()
                >= COMPACTION_RATIO * n_snapshot_rows
            ):
                self.snapshots.append(self.read().orderBy(self.keys), batch_id + 1)

    def amend(self, df: DataFrame) -> None:
        """Upsert ``df`` between two batches, without using a batch id."""
        self._write(df, max(self.upserts.batches(), default=0) + 1)

    def _live_folders(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and later deltas. Snapshot ``n`` covers batches below ``n``."""
        snapshots = self.snapshots.batches()
        snapshot_id = max(snapshots, default=0)
        delta_dirs = [
            path
            for version, path in self.upserts.batches().items()
            if version > snapshot_id * _VERSIONS_PER_BATCH
        ]
        return [snapshots[snapshot_id]] if snapshots else [], delta_dirs

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current row for each key. The optional ``key_filter`` is applied before any shuffle."""
        snapshot_dirs, delta_dirs = self._live_folders()
        snapshot = key_filter(self.snapshots.read_folders(snapshot_dirs))
        if not delta_dirs:
            return snapshot.select(self.columns)
        deltas = key_filter(self.upserts.read_folders(delta_dirs))
        updates = deltas.drop("write_no")
        if len(delta_dirs) > 1:
            values = F.struct(*[name for name in self.columns if name not in self.keys])
            latest = deltas.groupBy(self.keys).agg(
                F.max_by(values, "write_no").alias("newest")
            )
            updates = latest.select(*self.keys, "newest.*")
        if not snapshot_dirs:
            return updates.select(self.columns)
        join_condition = [snapshot[key].eqNullSafe(deltas[key]) for key in self.keys]
        return (
            snapshot.join(deltas, join_condition, "left_anti")
            .unionByName(updates)
            .select(self.columns)
        )

    def read_matching(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows whose first key column has a match in ``lookup_df``, merging only those rows."""
        if not self.is_started():
            return self.read().limit(0)
        key = F.col(self.keys[0])
        keys = lookup_df.select(key).dropna().distinct()
        keys, n_keys, min_key, max_key = materialize_with_metrics(
            keys, F.count("*"), F.min(key), F.max(key)
        )
        if n_keys <= MAX_PUSHDOWN_KEYS:
            key_predicate = key.isin([value for (value,) in keys.collect()])
            return self.read(lambda df: df.filter(key_predicate))
        return self.read(
            lambda df: KeySet(keys, n_keys).keep(
                df.filter(key.between(min_key, max_key))
            )
        )

    def read_where(self, condition: Column) -> DataFrame:
        """Read the current rows matching a selective predicate, using Parquet statistics to avoid a full merge."""
        snapshot_dirs, delta_dirs = self._live_folders()
        candidates = self.snapshots.read_folders(snapshot_dirs + delta_dirs).filter(
            condition
        )
        return self.read_matching(candidates).filter(condition)
