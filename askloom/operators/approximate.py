"""Approximate nearest neighbour search with an inverted file (IVF) index: each query probes only its nearest cells.

With about ``sqrt(n)`` cells, a query is compared with a small multiple of ``sqrt(n)`` vectors
instead of all ``n``. Scores are exact; only neighbours in unprobed cells can be missed.

Each vector space stores an ``effort`` that sets its scan budget. A top-``k`` query probes its nearest cells until
they cover ``effort * (mean cell size * k ** 0.25 + k)`` entries, and at least ``k``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.functions.vectors import is_usable
from askloom.limits import get_size_limit
from askloom.operators.cells import (
    CellClustering,
    Centres,
    iter_centroid_distances,
    train_cells,
    replace_columns,
)
from askloom.operators.matrices import VectorBlock, cell_bits, as_padded_matrix
from askloom.operators.neighbors import (
    QUERY_COLUMNS,
    Queries,
    nearest_in_place,
    nearest_neighbors_tiled,
    nearest_neighbors,
    search_split_by_k,
    without_surplus_copies,
)
from askloom.operators.skew import KeySet, top_n_per_group
from askloom.session import materialize

TARGET_RECALL = 0.95
# Until it is tuned on real queries, a space's effort is calibrated by using a sample of its own entries as queries.
# Real queries are less specific, so the samples keep only a fraction of their components and the effort gets a margin.
FITTING_ENTRIES = 200
FITTING_K = 20
FITTING_SHARE = 0.25
FITTING_RECALL = 0.98
FITTING_MARGIN = 1.25
MAX_MISPLACED = 0.3
OVERSIZED_CELL_FACTOR = 8
_EFFORT_STEP = 1.25
_PROBE_COLUMN_TYPES = {"cell_ids": "bigint", "remoteness": "double", "sizes": "bigint"}


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: entries with a ``cell_id``, their key columns, and centroids with ``mean_size`` and ``effort``."""

    entries: DataFrame
    keys: Sequence[str]
    centres: Centres

    def with_effort(self, effort: DataFrame | float) -> "CellIndex":
        """Return a copy with a constant effort, or with per-``space`` overrides from a DataFrame."""
        table = self.centres.table
        if not isinstance(effort, DataFrame):
            return replace(
                self,
                centres=replace(
                    self.centres, table=table.withColumn("effort", F.lit(float(effort)))
                ),
            )
        tuned = table.join(
            effort.select("space", F.col("effort").alias("tuned")), "space", "left"
        )
        updated = tuned.withColumn("effort", F.coalesce("tuned", "effort")).drop(
            "tuned"
        )
        return replace(self, centres=Centres.of(updated))


def _compute_scan_budget(
    effort: np.ndarray | float, mean_size: float, k: np.ndarray | int
) -> np.ndarray:
    return np.maximum(effort * (mean_size * k**0.25 + k), k)


def _merge_nearest_cells(block: VectorBlock, centres: pa.Table) -> Iterator[pa.Table]:
    """Merge one page of centroids into each query's list of cells to probe, sorted by distance."""
    effort = centres["effort"][0].as_py()
    mean_size = centres["mean_size"][0].as_py()
    for row_slice, distances in iter_centroid_distances(block, centres):
        rows = block.rows[row_slice]
        scan_budget = _compute_scan_budget(effort, mean_size, rows["k"].to_numpy())[
            :, None
        ]
        page_columns = (
            centres["cell_id"].to_numpy(),
            distances,
            centres["size"].to_numpy(),
        )
        columns = [
            np.hstack(
                [
                    as_padded_matrix(rows[name], fill_value),
                    np.broadcast_to(page_values, distances.shape),
                ]
            )
            for name, fill_value, page_values in zip(
                _PROBE_COLUMN_TYPES, (-1, math.inf, 0), page_columns, strict=True
            )
        ]
        # Avoid a full sort when a shortlist of a few times the expected cell count covers the scan budget.
        shortlist_size = int(
            min(3 * scan_budget.max() / mean_size + 8, columns[1].shape[1])
        )
        nearest_indices = columns[1].argpartition(shortlist_size - 1, axis=1)[
            :, :shortlist_size
        ]
        shortlist = [
            np.take_along_axis(column, nearest_indices, axis=1) for column in columns
        ]
        columns = (
            shortlist
            if (shortlist[2].sum(axis=1, keepdims=True) >= scan_budget).all()
            else columns
        )
        order = np.lexsort(columns[:2])
        *_, sizes = columns = [
            np.take_along_axis(column, order, axis=1) for column in columns
        ]
        is_probed = (sizes.cumsum(axis=1) - sizes < scan_budget) & (sizes > 0)
        offsets = np.append(0, is_probed.sum(axis=1).cumsum()).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, column[is_probed]) for column in columns
        )
        yield replace_columns(
            rows, **dict(zip(_PROBE_COLUMN_TYPES, list_arrays, strict=True))
        )


def _select_probe_cells(queries: DataFrame, index: CellIndex) -> DataFrame:
    empty_columns = {
        name: F.array().cast(f"array<{element_type}>")
        for name, element_type in _PROBE_COLUMN_TYPES.items()
    }
    return index.centres.sweep(queries.withColumns(empty_columns), _merge_nearest_cells)


def _build_probe_queries(queries: Queries, index: CellIndex) -> Queries:
    """Add each query's probe cells as the ``cell_bits`` bitmap, which stays small however many cells are probed."""

    def encode_cell_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(QUERY_COLUMNS).append_column(
                "cell_bits", cell_bits(batch["cell_ids"])
            )

    probes = _select_probe_cells(queries.rows.select(*QUERY_COLUMNS), index).select(
        *QUERY_COLUMNS, "cell_ids"
    )
    schema = probes.select(
        *QUERY_COLUMNS, F.lit(None).cast("array<int>").alias("cell_bits")
    ).schema
    return Queries.of(probes.mapInArrow(encode_cell_bits, schema))


def _search_in_tiles(probes: Queries, index: CellIndex) -> DataFrame:
    """Run a tiled search in cell order. Oversized cells likely hold many duplicates, so drop the surplus ones first."""
    bucket = F.xxhash64("space", "cell_id").alias("bucket")
    entries = index.entries.select(*index.keys, "space", "vector", "cell_id", bucket)
    is_oversized = F.col("size") > OVERSIZED_CELL_FACTOR * F.col("mean_size")
    oversized_cells = KeySet.of(index.centres.table.filter(is_oversized).select(bucket))
    if oversized_cells.size:
        pruned = without_surplus_copies(
            oversized_cells.keep(entries), index.keys, probes
        )
        entries = oversized_cells.exclude(entries).unionByName(materialize(pruned))
    sorted_entries = entries.drop("bucket").orderBy("space", "cell_id", *index.keys)
    return nearest_neighbors_tiled(probes, sorted_entries, index.keys)


def search_cells(queries: Queries, index: CellIndex) -> DataFrame:
    """Approximate ``nearest_neighbors`` by comparing each query only with the entries in its nearest cells."""
    probes = _build_probe_queries(queries, index)
    if probes.n_numbers <= get_size_limit(probes.rows, "broadcastNumbers"):
        return nearest_in_place(
            probes,
            index.entries.select(*index.keys, "space", "vector", "cell_id"),
            index.keys,
        )
    return search_split_by_k(
        probes, lambda probe_group: _search_in_tiles(probe_group, index)
    )


def _recall_curve_from_hits(
    queries: Queries, exact_hits: DataFrame, index: CellIndex
) -> DataFrame:
    hit_counts = exact_hits.groupBy("query_id", "cell_id").count()
    hit_cells = hit_counts.groupBy("query_id").agg(
        F.flatten(F.collect_list(F.array("cell_id", "count"))).alias("hits")
    )

    def compute_recall_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        efforts_by_space, totals = {}, {}
        for batch in batches:
            for space, k, *list_values in zip(*batch.columns, strict=True):
                space, (cell_ids, sizes, hits) = space.as_py(), (
                    items.values.to_numpy() for items in list_values
                )
                exponents = np.arange(-3, math.log(len(sizes), _EFFORT_STEP) + 1)
                efforts = efforts_by_space[space] = np.round(_EFFORT_STEP**exponents, 3)
                cum_sizes = sizes.cumsum()
                n_probed = np.searchsorted(
                    cum_sizes - sizes,
                    _compute_scan_budget(efforts, sizes.mean(), k.as_py()),
                )
                cum_hits = np.bincount(hits[::2], hits[1::2], cell_ids.max() + 1)[
                    cell_ids
                ].cumsum()
                counts = np.broadcast_arrays(
                    cum_hits[n_probed - 1],
                    cum_hits[-1],
                    cum_sizes[n_probed - 1],
                    cum_sizes[-1],
                )
                totals[space] = totals.get(space, 0) + np.array(counts)
        for space, efforts in efforts_by_space.items():
            columns = [[space] * len(efforts), efforts, *totals[space]]
            yield pa.record_batch(
                columns, ["space", "effort", "found", "wanted", "read", "held"]
            )

    # Join the hits first to avoid shuffling each query's full list of cells.
    return (
        _select_probe_cells(
            queries.rows.select(*QUERY_COLUMNS).join(hit_cells, "query_id"),
            index.with_effort(math.inf),
        )
        .select("space", "k", "cell_ids", "sizes", "hits")
        .mapInArrow(
            compute_recall_stats,
            "space string, effort double, found double, wanted double, read double, held double",
        )
        .groupBy("space", "effort")
        .agg(
            (F.sum("found") / F.sum("wanted")).alias("recall"),
            (F.sum("read") / F.sum("held")).alias("share_read"),
        )
    )


def compute_recall_curve(queries: Queries, index: CellIndex) -> DataFrame:
    """Compute ``recall`` against exact search and the fraction scanned (``share_read``) per ``space`` and ``effort``.

    An exact hit is found if and only if its cell is probed, so one exact search evaluates every effort.
    """
    return _recall_curve_from_hits(
        queries,
        nearest_neighbors(queries, index.entries, [*index.keys, "cell_id"]),
        index,
    )


def select_min_efforts(curve: DataFrame, target_recall: float) -> DataFrame:
    """Return the lowest effort per space that reaches the target recall. A curve's highest effort always does."""
    return (
        curve.filter(F.col("recall") >= target_recall)
        .groupBy("space")
        .agg(F.min("effort").alias("effort"))
    )


def index_cells(clustering: CellClustering, keys: Sequence[str]) -> CellIndex:
    """Build an index from a clustering, calibrating each space's effort on at most ``FITTING_ENTRIES`` entries."""
    space_window = Window.partitionBy("space")
    # A space containing only duplicates cannot be calibrated, so it keeps the default effort, which is a full scan.
    defaults = {
        "mean_size": F.avg("size").over(space_window),
        "effort": F.count("*").over(space_window).cast("double"),
    }
    index = CellIndex(
        clustering.members,
        keys,
        replace(
            clustering.centres, table=clustering.centres.table.withColumns(defaults)
        ),
    )
    sample = top_n_per_group(
        clustering.members,
        ["space"],
        [uniform_hash(DEFAULT_SEED, *keys)],
        FITTING_ENTRIES,
        "number",
    )
    query_id = F.xxhash64("space", "number").alias("query_id")
    k = F.lit(FITTING_K).cast("bigint").alias("k")
    masked_vector = F.transform(
        "vector",
        lambda x, i: x
        * (uniform_hash(DEFAULT_SEED, "number", i) < FITTING_SHARE).cast("float"),
    )
    queries = Queries.of(
        sample.select(query_id, "space", masked_vector.alias("vector"), k)
    )
    neighbor_hits = nearest_neighbors(
        queries, clustering.members, [*keys, "cell_id"]
    ).filter(F.col("score") < 1)
    min_efforts = select_min_efforts(
        _recall_curve_from_hits(queries, neighbor_hits, index), FITTING_RECALL
    )
    return index.with_effort(
        min_efforts.withColumn("effort", F.col("effort") * FITTING_MARGIN)
    )


def build_cell_index(entries: DataFrame, keys: Sequence[str]) -> CellIndex:
    """Cluster and index the usable entries of each space. A loosely converged clustering is sufficient for search."""
    return index_cells(
        train_cells(
            materialize(entries).filter(is_usable("vector")),
            max_misplaced=MAX_MISPLACED,
        ),
        keys,
    )
