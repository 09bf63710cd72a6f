"""Skew-resistant joins and running aggregates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.clock import MINUTE, period_index
from askloom.functions.columns import ColumnOrName
from askloom.limits import get_size_limit
from askloom.session import materialize, materialize_with_metrics

# The largest window group limit that Spark pushes down to each task before the shuffle.
MAX_GROUP_LIMIT_PUSHDOWN = 1_000
# Up to this many hot keys are inlined in the query plan as literals. Larger sets are joined as a table.
_MAX_INLINE_HOT_KEYS = 100
# Multiplier on the rows per salt when the join to the hot-key table is itself salted.
_COARSENING_FACTOR = 32


def _build_salter(
    rows: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> Callable[..., DataFrame] | None:
    """Return a function that adds each key's salt count as ``_salts``, or None if ``rows`` has no hot keys.

    Keys are counted by hash. A collision is harmless because it only salts a key unnecessarily.
    """
    key_hash = F.xxhash64(*keys)
    n_salts = F.ceil(F.count("*") / rows_per_salt).cast("int")
    hot_keys = (
        rows.groupBy(key_hash.alias("_key"))
        .agg(n_salts.alias("_needed"))
        .filter(F.col("_needed") > 1)
    )
    collected_keys = hot_keys.orderBy("_key").take(_MAX_INLINE_HOT_KEYS + 1)
    if not collected_keys:
        return None
    if len(collected_keys) <= _MAX_INLINE_HOT_KEYS:
        salt_counts = F.create_map(
            *(F.lit(value) for row in collected_keys for value in row)
        ).cast("map<bigint, int>")
        return lambda df, _: df.withColumn(
            "_salts", F.coalesce(salt_counts[key_hash], F.lit(1))
        )

    hot_keys, n_hot_keys = materialize_with_metrics(hot_keys)

    def add_salt_counts(df: DataFrame, spread_by: ColumnOrName) -> DataFrame:
        keyed = df.select(
            F.struct("*").alias("_row"),
            key_hash.alias("_key"),
            F.xxhash64(spread_by).alias("_by"),
        )
        if n_hot_keys <= get_size_limit(rows, "broadcastKeys"):
            joined = keyed.join(F.broadcast(hot_keys), "_key", "left")
        else:
            joined = _salted_join(
                keyed,
                hot_keys,
                ["_key"],
                "left",
                "_by",
                rows_per_salt * _COARSENING_FACTOR,
            )
        return joined.select("_row.*", F.coalesce("_needed", F.lit(1)).alias("_salts"))

    return add_salt_counts


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    spread_by: ColumnOrName,
    rows_per_salt: int,
) -> DataFrame:
    add_salt_counts = _build_salter(rows, keys, rows_per_salt)
    if add_salt_counts is None:
        return rows.join(lookup, keys, how)
    salted = add_salt_counts(rows, spread_by).withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), "_salts").cast("int")
    )
    # Align the join key types, because equal values of different types can hash differently.
    aligned = lookup.withColumns(
        {
            key: F.col(key).try_cast(rows.schema[key].dataType.simpleString())
            for key in keys
        }
    )
    replicated = add_salt_counts(aligned, keys[0]).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str = "inner",
    *,
    spread_by: ColumnOrName,
    limit: str = "rowsPerSalt",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with unique join keys, salting the keys that are hot in ``rows``.

    A scan of the key columns finds the keys whose row count exceeds the size limit named by ``limit``.
    Their rows are salted with a hash of ``spread_by``, which is deterministic across task retries, and
    only their lookup rows are replicated. ``rows`` is read more than once, so materialize it if the
    join key is expensive to compute.
    """
    return _salted_join(
        rows,
        lookup,
        [on] if isinstance(on, str) else on,
        how,
        spread_by,
        get_size_limit(rows, limit),
    )


@dataclass(frozen=True)
class LookupTable:
    """A materialized lookup table with unique keys and a known size, for joining to a large DataFrame.

    Small tables are broadcast to avoid shuffling the large side. Larger tables use a salted join.
    """

    table: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame, size: Column | None = None) -> Self:
        """Materialize ``table`` and count its rows. For array columns, pass a ``size`` aggregate that counts elements."""
        return cls(
            *materialize_with_metrics(table, F.count("*") if size is None else size)
        )

    def attach(
        self, rows: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the lookup table."""
        if self.size <= get_size_limit(rows, "broadcastKeys"):
            return rows.join(F.broadcast(self.table), on, how)
        # Duplicate rows are identical in every column, so salt by input partition instead.
        return skew_join(rows, self.table, on, how, spread_by=F.spark_partition_id())


class KeySet(LookupTable):
    """The distinct values of one id column, used to filter or flag the rows of a large DataFrame."""

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (left semi join)."""
        return self.attach(rows, self.table.columns, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is null or not in the set (left anti join)."""
        return self.attach(rows, self.table.columns, "left_anti")

    def flag(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key is in the set."""
        flags = LookupTable(self.table.withColumn(output_col, F.lit(True)), self.size)
        return flags.attach(rows, self.table.columns, "left").fillna(
            {output_col: False}
        )


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[ColumnOrName],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    For ``n`` up to ``MAX_GROUP_LIMIT_PUSHDOWN``, the limit is applied before the shuffle, so no task
    receives an entire large group.
    """
    ranked = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def _add_partial_running_aggregates(
    rows: DataFrame,
    agg_func: Callable[[ColumnOrName], Column],
    value: ColumnOrName,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
    frame_end: int,
) -> DataFrame:
    """Add ``_earlier`` (aggregate of the key's preceding blocks) and ``_inside`` (running aggregate within the block)."""
    bucketed = rows.withColumn("_block", block)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = (
        bucketed.groupBy(*keys, "_block")
        .agg(agg_func(value).alias("_total"))
        .select(
            *keys, "_block", agg_func("_total").over(preceding_window).alias("_earlier")
        )
        .filter(F.col("_earlier").isNotNull())
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    return bucketed.withColumn(
        "_inside",
        agg_func(value).over(
            block_window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
    ).join(prefix_aggregates, [*keys, "_block"], "left")


def running_sum(
    rows: DataFrame,
    output_col: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the cumulative sum of ``value`` per key, including the current row.

    ``block`` splits a key's rows into contiguous ranges and must be non-decreasing in ``order``. Each task
    sorts only a block or the per-block totals, so a hot key is spread across many tasks. Keys must be non-null.
    """
    partials = _add_partial_running_aggregates(
        rows, F.sum, value, keys, order, block, Window.currentRow
    )
    total = F.coalesce("_earlier", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return partials.select(*rows.columns, total.alias(output_col))


def preceding_max(
    rows: DataFrame,
    output_col: str,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    block: Column,
) -> DataFrame:
    """Add the maximum ``value`` over each key's preceding rows, or null if none. See ``running_sum`` for ``block``."""
    partials = _add_partial_running_aggregates(
        rows, F.max, value, keys, order, block, -1
    )
    return partials.select(
        *rows.columns, F.greatest("_earlier", "_inside").alias(output_col)
    )


def max_as_of(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    value_col: str,
    *,
    inclusive: bool,
    spread_by: str,
) -> DataFrame:
    """As-of join that adds the maximum ``value_col`` among the key's events before each row's ``at`` timestamp.

    With ``inclusive``, events at the same timestamp also count. Both sides are reduced to a single timeline
    with one row per key and timestamp, which avoids a many-to-many join even for bursts of events.
    """
    combined = events.select(key, "at", value_col).unionByName(
        rows.select(key, "at"), allowMissingColumns=True
    )
    timeline = materialize(
        combined.dropna(subset=key)
        .groupBy(key, "at")
        .agg(F.max(value_col).alias("_now"))
    )
    timeline = preceding_max(
        timeline,
        "_before",
        "_now",
        keys=[key],
        order=["at"],
        block=period_index("at", MINUTE),
    )
    max_value = F.greatest("_before", "_now") if inclusive else F.col("_before")
    as_of_values = timeline.select(key, "at", max_value.alias(value_col)).dropna(
        subset=value_col
    )
    return skew_join(rows, as_of_values, [key, "at"], "left", spread_by=spread_by)
