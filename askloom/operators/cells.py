"""Cluster unit vectors into cells with k-means, training all vector spaces at once.

Centroids are stored in a DataFrame and broadcast one bounded page at a time, and each task computes partial
sums per cell, so vectors are never shuffled. Initial centroids are sampled by hash and distances are computed on
quantized values, so the clustering is independent of row order and partitioning. MLlib's k-means does not
guarantee that, and cannot use the fraction of reassigned vectors as its stopping criterion.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askloom.functions.columns import let
from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.functions.vectors import squared_norm
from askloom.limits import get_size_limit
from askloom.operators.matrices import (
    VectorBlock,
    as_matrix,
    row_slices,
    split_by_column,
    iter_vector_blocks,
)
from askloom.operators.skew import LookupTable
from askloom.session import materialize, materialize_with_metrics

MAX_PASSES = 200
# Dot products of unit vectors quantized at this scale are exact in double precision, in any summation order.
QUANTIZATION_SCALE = float(2**24)
_CELL_SUMS_SCHEMA = "space string, cell_id bigint, total array<double>"

# Takes the vectors and centroids of one space, and yields the vectors' rows with some columns updated.
BlockTransform = Callable[[VectorBlock, pa.Table], Iterator[pa.Table]]


def replace_columns(rows: pa.Table, **columns: np.ndarray | pa.Array) -> pa.Table:
    """Return a copy of an Arrow table with the given columns replaced."""
    return pa.table(
        {name: columns.get(name, rows[name]) for name in rows.column_names}, rows.schema
    )


def iter_centroid_distances(
    block: VectorBlock, centres: pa.Table
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each row slice with a matrix of proxy distances that rank the centroids as Euclidean distance does."""
    vectors, centroids = (
        np.round(matrix * QUANTIZATION_SCALE) / QUANTIZATION_SCALE
        for matrix in (block.unit(), as_matrix(centres["centre"]))
    )
    half_squared_norms = np.einsum("ij,ij->i", centroids, centroids) / 2
    for row_slice in row_slices(len(vectors), len(centroids)):
        yield row_slice, half_squared_norms - vectors[row_slice] @ centroids.T


def _apply_centroid_page(
    page: Broadcast, step: BlockTransform, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids_by_space = dict(split_by_column(page.value, "space"))
    for space, block in iter_vector_blocks(batches):
        for rows in (
            step(block, centroids_by_space[space])
            if space in centroids_by_space
            else [block.rows]
        ):
            yield from rows.to_batches()


@dataclass(frozen=True)
class Centres:
    """A materialized centroid table (``space``, ``cell_id``, ``centre``, ...) and its total vector element count."""

    table: DataFrame
    n_numbers: int

    @classmethod
    def of(cls, table: DataFrame) -> "Centres":
        """Materialize a centroid table and count its vector elements."""
        return cls(*materialize_with_metrics(table, F.sum(F.size("centre"))))

    def sweep(self, rows: DataFrame, step: BlockTransform) -> DataFrame:
        """Apply ``step`` to rows with a usable ``vector`` once per centroid page, broadcasting one page at a time."""
        n_pages = max(
            math.ceil(2 * self.n_numbers / get_size_limit(rows, "numbersPerBlock")), 1
        )
        for page_no in range(n_pages):
            page = self.table.filter(
                F.pmod(F.xxhash64("space", "cell_id"), F.lit(n_pages)) == page_no
            ).toArrow()
            broadcast_page = rows.sparkSession.sparkContext.broadcast(
                page.sort_by("cell_id")
            )
            rows = (materialize(rows) if page_no else rows).mapInArrow(
                partial(_apply_centroid_page, broadcast_page, step), rows.schema
            )
        return rows


@dataclass(frozen=True)
class CellClustering:
    """Vectors with their ``cell_id`` and squared ``distance`` to its centroid, and each cell's centroid and ``size``."""

    members: DataFrame
    centres: Centres


def square_root_cells(n_vectors: Column) -> Column:
    """Return ``ceil(sqrt(n_vectors))``, the cell count that balances the costs of selecting and scanning cells."""
    return F.ceil(F.sqrt(n_vectors))


def _init_centroids(
    vectors: DataFrame, n_cells: Callable[[Column], Column], seed: int
) -> Centres:
    """Pick each space's distinct unit vectors with the lowest hashes. Only about twice that many are shuffled."""
    unit_vector = let(
        F.sqrt(squared_norm("vector")),
        lambda norm: F.transform("vector", lambda x: (x / norm).cast("float")),
    )
    hashed = vectors.select("space", unit_vector.alias("centre")).withColumn(
        "lot", uniform_hash(seed, "centre")
    )
    n_centroids = n_cells(F.count("*"))
    quotas = hashed.groupBy("space").agg(
        n_centroids.alias("wanted"),
        ((2 * n_centroids + 64) / F.approx_count_distinct("lot")).alias("limit"),
    )
    candidates = (
        LookupTable.of(quotas)
        .attach(hashed, "space")
        .filter(F.col("lot") < F.col("limit"))
        .distinct()
    )
    cell_id = (
        F.row_number()
        .over(Window.partitionBy("space").orderBy("lot", "centre"))
        .cast("bigint")
        - 1
    )
    centroids = candidates.withColumn("cell_id", cell_id).filter(
        F.col("cell_id") < F.col("wanted")
    )
    return Centres.of(
        centroids.select("space", "cell_id", F.col("centre").cast("array<double>"))
    )


def _update_nearest_centroid(
    block: VectorBlock, centres: pa.Table
) -> Iterator[pa.Table]:
    """Update each vector's ``nearest`` centroid so far, and its ``distance`` if its assigned centroid is in this page."""
    cell_ids = centres["cell_id"].to_numpy()
    assigned_ids = block.rows["cell_id"].to_numpy()
    nearest, best_proxy, distance = (
        block.rows[name].to_numpy().copy() for name in ("nearest", "least", "distance")
    )
    for row_slice, proxy_distances in iter_centroid_distances(block, centres):
        page_nearest = cell_ids[proxy_distances.argmin(axis=1)]
        page_min = proxy_distances.min(axis=1)
        is_better = (page_min < best_proxy[row_slice]) | (
            (page_min == best_proxy[row_slice]) & (page_nearest < nearest[row_slice])
        )
        nearest[row_slice][is_better], best_proxy[row_slice][is_better] = (
            page_nearest[is_better],
            page_min[is_better],
        )
    is_in_page = np.isin(assigned_ids, cell_ids)
    assigned_centroids = as_matrix(centres["centre"])[
        np.searchsorted(cell_ids, assigned_ids[is_in_page])
    ]
    distance[is_in_page] = np.square(block.unit()[is_in_page] - assigned_centroids).sum(
        axis=1
    )
    yield replace_columns(
        block.rows, nearest=nearest, least=best_proxy, distance=distance
    )


def _sum_by_cell(
    blocks: Iterable[tuple[str, np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Sum matrix rows by space and cell, given ``(space, cell_ids, matrix)`` tuples."""
    totals = defaultdict(float)
    for space, cell_ids, matrix in blocks:
        order = np.argsort(cell_ids)
        cells, starts = np.unique(cell_ids[order], return_index=True)
        for cell, total in zip(
            cells.tolist(), np.add.reduceat(matrix[order], starts), strict=True
        ):
            totals[space, cell] += total
    if totals:
        spaces, cells = zip(*totals, strict=True)
        yield pa.record_batch(
            {"space": spaces, "cell_id": cells, "total": list(totals.values())}
        )


def _compute_centroids(members: DataFrame) -> Centres:
    """Compute each cell's mean. Each task emits one array per cell: the sum of its unit vectors, then their count."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_by_cell(
            (
                space,
                block.rows["cell_id"].to_numpy(),
                np.column_stack([block.unit(), np.ones(len(block))]),
            )
            for space, block in iter_vector_blocks(batches)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _sum_by_cell(
            (space, rows["cell_id"].to_numpy(), as_matrix(rows["total"]))
            for batch in batches
            for space, rows in split_by_column(pa.table(batch), "space")
        )

    partial_sums = members.select("space", "cell_id", "vector").mapInArrow(
        compute_partial_sums, _CELL_SUMS_SCHEMA
    )
    totals = partial_sums.repartition("space", "cell_id").mapInArrow(
        merge_partial_sums, _CELL_SUMS_SCHEMA
    )
    centroid = F.transform(
        F.slice("total", 1, F.size("total") - 1), lambda x: x / F.col("size")
    )
    totals_with_size = totals.withColumn(
        "size", F.element_at("total", -1).cast("bigint")
    )
    return Centres.of(
        totals_with_size.select("space", "cell_id", "size", centroid.alias("centre"))
    )


def train_cells(
    vectors: DataFrame,
    n_cells: Callable[[Column], Column] = square_root_cells,
    max_misplaced: float = 0.04,
    settled_space: str | None = None,
    seed: int = DEFAULT_SEED,
) -> CellClustering:
    """Cluster usable, materialized ``vectors`` into cells, numbered from 0 within each ``space``.

    Iterates until the fraction of vectors not assigned to their nearest centroid is at most ``max_misplaced``,
    both overall and within ``settled_space``.
    """
    is_misplaced = (F.col("nearest") != F.col("cell_id")).cast("int")
    misplaced_metric = F.greatest(
        F.avg(is_misplaced),
        F.avg(F.when(F.col("space") == settled_space, is_misplaced)),
    )
    initial_state = {
        "nearest": F.lit(-1).cast("bigint"),
        "least": F.lit(math.inf),
        "distance": F.lit(0.0),
    }
    members = vectors.withColumn("cell_id", initial_state["nearest"])
    centres = _init_centroids(vectors, n_cells, seed)
    for iteration in range(MAX_PASSES):
        members, misplaced_fraction = materialize_with_metrics(
            centres.sweep(members.withColumns(initial_state), _update_nearest_centroid),
            misplaced_metric,
        )
        if iteration and misplaced_fraction <= max_misplaced:
            return CellClustering(members.drop("nearest", "least"), centres)
        members = members.withColumn("cell_id", F.col("nearest"))
        centres = _compute_centroids(members)
    raise RuntimeError(f"The cells did not settle within {MAX_PASSES} passes.")
