"""Exact k-nearest-neighbour join.

Queries have ``query_id``, ``space``, ``vector`` and ``k``; entries have their key columns, ``space``
and ``vector``. Query-entry pairs are never materialized as rows: each task multiplies a block of queries
by a block of entries and emits only the top ``k`` per query, and a window function merges the results.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from askloom.functions.vectors import vector_space_key
from askloom.limits import get_size_limit
from askloom.memory import release_memory
from askloom.operators.matrices import (
    VECTOR_BATCH_SIZE,
    find_top_k_matches,
    decode_cell_bits,
    from_binary,
    serialize_batches,
    to_binary,
    unpack,
)
from askloom.operators.skew import (
    MAX_GROUP_LIMIT_PUSHDOWN,
    KeySet,
    top_n_per_group,
    running_sum,
)
from askloom.session import materialize, materialize_with_metrics, get_task_slots

QUERY_COLUMNS = ("query_id", "space", "vector", "k")

# Sizes are measured in vector elements. This is the approximate memory overhead of a row's ids.
NUMBERS_PER_ROW_OVERHEAD = 16
# A search task holds up to three copies of a query vector, and several copies of each hit while sorting.
COPIES_PER_VECTOR, NUMBERS_PER_HIT = 3, 32
# Cap on ``k`` in size estimates, because the hits of a query with a larger ``k`` are spread over many tasks.
MAX_HITS_COUNTED = 50_000
# Maximum number of entry blocks read per task, which bounds task duration.
BLOCKS_PER_TILE = 128
SCORE_BUCKETS = 10_000
# Maximum number of cell ids to inline in the scan filter, so that Parquet predicate pushdown skips other cells.
MAX_INLINE_CELLS = 1_000


def _total_query_size() -> Column:
    """Return an aggregate that estimates the memory used by queries and their hits in a search task."""
    vector_size = COPIES_PER_VECTOR * F.coalesce(F.array_size("vector"), F.lit(0))
    return F.sum(
        vector_size
        + NUMBERS_PER_HIT * F.least("k", F.lit(MAX_HITS_COUNTED))
        + NUMBERS_PER_ROW_OVERHEAD
    )


@dataclass(frozen=True)
class Queries:
    """Materialized queries with their size, which determines the join strategy, maximum ``k`` and row count."""

    rows: DataFrame
    n_numbers: int
    max_k: int
    n_rows: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Queries":
        """Materialize and measure rows that have the ``QUERY_COLUMNS``, keeping only those with a positive ``k``."""
        size = _total_query_size() + (
            F.sum(F.size("cell_bits")) if "cell_bits" in rows.columns else 0
        )
        return cls(
            *materialize_with_metrics(
                rows.filter(F.col("k") > 0), size, F.max("k"), F.count("*")
            )
        )


def space_and_vector(vector: str) -> list[Column]:
    """Build the ``space`` and ``vector`` columns from ``model_id`` and the named vector column."""
    return [
        vector_space_key("model_id", vector).alias("space"),
        F.col(vector).cast("array<float>").alias("vector"),
    ]


def as_entries(index: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Project an index to the entries schema."""
    return index.select(*keys, *space_and_vector("embedding"))


def _sort_key_columns(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name == "sort_key"]


def _match_schema(
    queries: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> StructType:
    types = {key: entries.schema[key].dataType for key in keys} | {
        "score": DoubleType()
    }
    types |= {name: queries.schema[name].dataType for name in ("query_id", "k")}
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _rank_matches(matches: DataFrame, keys: Sequence[str], max_k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Queries with a very large ``k`` are ranked by score bucket to avoid skew."""
    order = [F.desc("score"), *keys]
    max_rows_per_task = get_size_limit(matches, "rowsPerSalt")
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(*order))
        .cast("bigint")
    )
    if max_k <= max_rows_per_task:
        ranked = matches.withColumn("rank", rank)
    else:
        matches = materialize(matches)
        is_large_k = F.col("k") > max_rows_per_task
        score_bucket = F.floor(-F.col("score") * SCORE_BUCKETS)
        large_k_ranked = running_sum(
            matches.filter(is_large_k),
            "rank",
            F.lit(1),
            keys=["query_id"],
            order=order,
            block=score_bucket,
        )
        ranked = (
            matches.filter(~is_large_k)
            .withColumn("rank", rank)
            .unionByName(large_k_ranked)
        )
    return ranked.filter(F.col("rank") <= F.col("k")).select(
        "query_id", "rank", *keys, "score"
    )


def without_surplus_copies(
    entries: DataFrame, keys: Sequence[str], queries: Queries
) -> DataFrame:
    """Drop entries that cannot be in any query's top ``k`` because ``k`` lower keys have an identical vector.

    Otherwise every query block would read all duplicates. Pruning is skipped for a very large ``k``,
    where it would shuffle the duplicates into a single task. Duplicates share the same ``sort_key``, if present.
    """
    if queries.max_k > MAX_GROUP_LIMIT_PUSHDOWN:
        return entries
    group_keys = [*_sort_key_columns(entries), F.xxhash64("vector"), "space", "vector"]
    return top_n_per_group(entries, group_keys, keys, queries.max_k, "copy_no").drop(
        "copy_no"
    )


def search_split_by_k(
    queries: Queries, search: Callable[[Queries], DataFrame]
) -> DataFrame:
    """Search queries with a very large ``k`` separately, so that duplicate pruning still applies to the rest."""
    if queries.max_k <= MAX_GROUP_LIMIT_PUSHDOWN:
        return search(queries)
    is_large_k = F.col("k") > MAX_GROUP_LIMIT_PUSHDOWN
    return search(Queries.of(queries.rows.filter(~is_large_k))).unionByName(
        search(Queries.of(queries.rows.filter(is_large_k)))
    )


def nearest_in_place(
    queries: Queries, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast the queries and scan the entries in place.

    The queries must fit within the broadcast limit. If they have ``cell_bits``, only those cells are searched.
    """
    query_table = queries.rows.toArrow()
    if "cell_bits" in query_table.column_names:
        cells = decode_cell_bits(query_table["cell_bits"])
        if len(cells) <= MAX_INLINE_CELLS:
            entries = entries.filter(
                f"cell_id IN ({', '.join(map(str, cells)) or 'NULL'})"
            )
    broadcast_queries = entries.sparkSession.sparkContext.broadcast(query_table)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from find_top_k_matches(broadcast_queries.value, batches, keys)
        release_memory()

    return _rank_matches(
        entries.mapInArrow(
            search_partition, _match_schema(queries.rows, entries, keys)
        ),
        keys,
        queries.max_k,
    )


def nearest_neighbors(
    queries: Queries, entries: DataFrame, keys: Sequence[str], stored: bool = False
) -> DataFrame:
    """Return ``query_id``, ``rank``, the keys and ``score`` for the ``k`` nearest entries of each query.

    The score is the cosine similarity rounded to six decimals, with ties broken by the lower key. Null, zero
    and non-finite vectors match nothing. Queries within the broadcast limit are broadcast and the index is
    scanned in place. Larger query sets use a tiled join. If the queries have a ``sort_key``, they are
    range-partitioned by it, so adjacent queries share a tile and the computation for their common terms.
    Tiles read short count vectors first: these yield most hits, which lets long vectors be pruned in groups.
    Other vectors need no ordering. If they are ``stored``, and so cheap to rescan, only hot duplicates are shuffled.
    """
    if queries.n_numbers <= get_size_limit(entries, "broadcastNumbers"):
        return nearest_in_place(
            replace(queries, rows=queries.rows.select(*QUERY_COLUMNS)), entries, keys
        )
    queries = replace(
        queries,
        rows=queries.rows.select(*QUERY_COLUMNS, *_sort_key_columns(queries.rows)),
    )
    prune_duplicates = (
        _prune_hot_duplicates
        if stored and not queries.rows.filter(~_is_count_vector()).isEmpty()
        else _prune_all_duplicates
    )
    return search_split_by_k(
        queries,
        lambda subset: nearest_neighbors_tiled(
            subset, prune_duplicates(entries, keys, subset), keys
        ),
    )


def _is_count_vector() -> Column:
    vector = F.col("vector")
    return vector.eqNullSafe(vector.try_cast("array<tinyint>").cast("array<float>"))


def _prune_all_duplicates(
    entries: DataFrame, keys: Sequence[str], queries: Queries
) -> DataFrame:
    return without_surplus_copies(_encode_entries(entries, keys), keys, queries)


def _prune_hot_duplicates(
    entries: DataFrame, keys: Sequence[str], queries: Queries
) -> DataFrame:
    """Like ``_prune_all_duplicates``, but shuffle only the vectors whose hash occurs more than ``max_k`` times.

    A hash collision only causes a vector to be shuffled unnecessarily.
    """
    entries = entries.select(*keys, "space", "vector")
    hashed = entries.withColumn("vector_hash", F.xxhash64("space", "vector"))
    hash_counts = hashed.groupBy("vector_hash").count()
    hot_hashes = KeySet.of(
        hash_counts.filter(F.col("count") > queries.max_k).select("vector_hash")
    )
    # Splitting the entries on a hash set too large to broadcast would shuffle them twice.
    if hot_hashes.size > get_size_limit(entries, "broadcastKeys"):
        return _prune_all_duplicates(entries, keys, queries)
    pruned = _decode_entries(
        _prune_all_duplicates(hot_hashes.keep(hashed), keys, queries), keys
    )
    return hot_hashes.exclude(hashed).drop("vector_hash").unionByName(pruned)


def _encode_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode entries with ``to_binary``, because Spark groups by a float array one element at a time."""
    encoded_columns = F.lit(None).cast("binary").alias("vector"), F.lit(None).cast(
        "bigint"
    ).alias("sort_key")
    return entries.select(*keys, "space", "vector").mapInArrow(
        to_binary, entries.select(*keys, "space", *encoded_columns).schema
    )


def _decode_entries(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Decode the output of ``_encode_entries`` back to float vectors."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in chain.from_iterable(map(from_binary, batches)):
            yield rows.drop_columns("vector").append_column(
                "vector", rows["vector"].cast(pa.list_(pa.float32()))
            )

    vector = F.lit(None).cast("array<float>").alias("vector")
    return entries.mapInArrow(
        decode_batches, entries.select(*keys, "space", vector).schema
    )


def _pack_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pa.table(batch).to_batches(VECTOR_BATCH_SIZE):
            for sort_key, rows in (
                from_binary(chunk) if "sort_key" in chunk.column_names else [(0, chunk)]
            ):
                n_elements = len(rows["vector"].flatten())
                yield pa.record_batch(
                    {
                        "held": [serialize_batches([rows])],
                        "n_numbers": [n_elements],
                        "sort_key": [sort_key],
                    }
                )
    release_memory()


def _pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if block := list(batches):
        yield pa.record_batch({"asked": [serialize_batches(block)]})


def _unpack_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield a tile's queries, then its entry blocks. Batches are not retained once their blocks are read."""
    for batch_index, batch in enumerate(batches):
        if batch_index == 0:
            yield unpack(batch["asked"][0])
        yield from map(unpack, batch["held"])


def _estimate_packing_savings(queries: Queries) -> int:
    """Estimate the memory saved by packing queries: if all are count vectors, their copies use one byte per element."""
    n_elements = queries.rows.agg(
        F.when(F.every(_is_count_vector()), F.sum(F.array_size("vector")))
    ).first()[0]
    return (COPIES_PER_VECTOR - 1) * (n_elements or 0)


def _build_query_blocks(queries: Queries) -> DataFrame:
    """Materialize one row and partition per query block, sized to fit in memory and balance load across cores."""
    slots = get_task_slots(queries.rows.sparkSession)
    query_size = queries.n_numbers
    if query_size > (
        capacity := slots * get_size_limit(queries.rows, "numbersPerBlock")
    ):
        query_size -= _estimate_packing_savings(queries)
    n_blocks = max(min(slots * math.ceil(query_size / capacity), queries.n_rows), 1)
    if "sort_key" in queries.rows.columns:
        partitioned = queries.rows.repartitionByRange(
            n_blocks, "sort_key", "query_id"
        ).drop("sort_key")
    else:
        partitioned = queries.rows.repartition(n_blocks, "query_id")
    return materialize(partitioned.mapInArrow(_pack_queries, "asked binary"))


def _entry_stretches(entries: DataFrame, max_k: int) -> DataFrame:
    """Materialize one row per entry block and group the blocks into partitions, ordered by ``sort_key`` if present."""
    has_sort_key = "sort_key" in entries.columns
    if has_sort_key:
        entries = entries.sortWithinPartitions("sort_key")
    entry_blocks, n_elements = materialize_with_metrics(
        entries.mapInArrow(
            _pack_entries, "held binary, n_numbers bigint, sort_key bigint"
        ),
        F.sum("n_numbers"),
    )
    # Large partitions leave fewer matches to merge, but with a very large ``k`` one task would hold too many.
    if max_k > MAX_GROUP_LIMIT_PUSHDOWN:
        return entry_blocks
    n_partitions = (
        n_elements // (BLOCKS_PER_TILE * get_size_limit(entries, "numbersPerBlock")) + 1
    )
    if has_sort_key:
        # Sorting the entries directly would compute their embeddings twice, because range partitioning samples its input.
        entry_blocks = materialize(
            entry_blocks.orderBy(
                F.pmod(F.xxhash64("held"), F.lit(n_partitions)), "sort_key"
            )
        )
    return entry_blocks.coalesce(n_partitions)


def nearest_neighbors_tiled(
    queries: Queries, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``nearest_in_place``, but use a tiled join that scales to any number of queries.

    Both sides are materialized once, with many vectors packed per row. Each task holds one query block in memory
    and streams one partition of entries, so vectors are never replicated per block or cell through a shuffle.
    """
    tiles = _entry_stretches(entries, queries.max_k).crossJoin(
        _build_query_blocks(queries).hint("shuffle_replicate_nl")
    )
    # The id's lower 33 bits are the row number within the partition. Only the first row needs to pass the queries to Python.
    is_first_row = F.monotonically_increasing_id() % 2**33 == 0

    def search_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _unpack_tile(batches)
        if (query_table := next(tables, None)) is not None:
            yield from find_top_k_matches(
                query_table, chain.from_iterable(map(pa.Table.to_batches, tables)), keys
            )
        release_memory()

    tiles = tiles.select("held", F.when(is_first_row, F.col("asked")).alias("asked"))
    return _rank_matches(
        tiles.mapInArrow(search_tile, _match_schema(queries.rows, entries, keys)),
        keys,
        queries.max_k,
    )
