"""NumPy and Arrow kernels that vector search tasks run on their record batches."""

from collections.abc import Container, Iterable, Iterator, Sequence
from copy import copy
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askloom.functions.vectors import SCORE_DECIMALS
from askloom.memory import release_memory
from askloom.operators.cones import ROW_BATCH_SIZE, ConeIndex
from askloom.operators.term_sums import (
    BundleSizeTuner,
    IndexPairs,
    QueryTerms,
    TermSums,
    as_bytes,
    coalesce_pairs,
    split_evenly,
)

SCORE_BATCH_SIZE = 1 << 19
VECTOR_BATCH_SIZE = 4_096
COUNT_BATCH_SIZE = 1 << 23
FLOAT_BATCH_SIZE = 1 << 20
HIT_BATCH_SIZE = 1 << 14
ENTRIES_PER_GROUP = 32
CELLS_PER_WORD = 32
# A square score matrix of this size fits in a core's cache.
SCORE_TILE_SIZE = 512
# After ``WARMUP_BLOCKS * k`` blocks, most blocks no longer change a query's top-k.
WARMUP_BLOCKS = 3
# Minimum query counts that justify building a cone index (per space) and searching it (per ``k``).
QUERIES_TO_FORM_CONES = 2_048
QUERIES_TO_SEARCH_CONES = 256
# Per-cone maxima give a tight bound on a query's ``k``-th best score only with at least this many cones per hit.
CONES_PER_HIT, MAX_HITS_BY_CONES = 4, 64


def row_slices(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Return row slices sized so that a matrix with ``n_columns`` columns takes a few megabytes."""
    step = max(SCORE_BATCH_SIZE // max(n_columns, 1), 32)
    return (slice(start, start + step) for start in range(0, n_rows, step))


def split_by_column(table: pa.Table, column: str) -> Iterator[tuple[object, pa.Table]]:
    """Yield each distinct value of a column with its rows, preserving row order within each group."""
    if len(pc.unique(table[column])) > 1:
        table = table.sort_by(column)
    start = 0
    for value_count in pc.value_counts(table[column]).to_pylist():
        yield value_count["values"], table.slice(start, value_count["counts"])
        start += value_count["counts"]


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def as_padded_matrix(lists: pa.ChunkedArray, fill_value: float) -> np.ndarray:
    """Convert variable-length lists to a matrix, right-padding each row with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max(initial=0)), fill_value, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def cell_bits(cell_ids: pa.ListArray) -> pa.ListArray:
    """Encode each list of cell IDs as a bitmap of 32-bit words, with one bit per cell."""
    cells = cell_ids.flatten().to_numpy()
    n_words = int(cells.max(initial=0)) // CELLS_PER_WORD + 1
    cell_mask = np.zeros((len(cell_ids), n_words * CELLS_PER_WORD), dtype=bool)
    cell_mask[
        np.repeat(np.arange(len(cell_ids)), cell_ids.value_lengths().to_numpy()), cells
    ] = True
    words = np.packbits(cell_mask, bitorder="little").view("<i4")
    return pa.ListArray.from_arrays(
        np.arange(len(cell_ids) + 1, dtype=np.int32) * n_words, words
    )


def decode_cell_bits(bitmaps: pa.ChunkedArray) -> list[int]:
    """Return the cell IDs that are set in any of the given ``cell_bits`` bitmaps."""
    words = np.bitwise_or.reduce(as_padded_matrix(bitmaps, 0), axis=0).astype("<i4")
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little")
    ).tolist()


def serialize_batches(batches: Sequence[pa.RecordBatch]) -> bytes:
    """Serialize batches to a compressed Arrow IPC stream, downcasting ``vector`` to int8 if that is lossless."""
    table = pa.Table.from_batches(batches)
    flat_vectors = (
        batch["vector"].flatten().to_numpy(zero_copy_only=False) for batch in batches
    )
    if all(np.array_equal(values, as_bytes(values)) for values in flat_vectors):
        table = table.drop_columns("vector").append_column(
            "vector", table["vector"].cast(pa.list_(pa.int8()))
        )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(value: pa.BinaryScalar) -> pa.Table:
    """Deserialize the output of ``serialize_batches`` into a table."""
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


class VectorBlock:
    """Rows from one vector space, filtered to those whose ``vector`` is valid (non-zero and finite)."""

    def __init__(self, table: pa.Table):
        matrix = as_matrix(table["vector"])
        norm2 = np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)
        is_valid = np.isfinite(norm2) & (norm2 > 0)
        if not is_valid.all():
            table = table.filter(is_valid)
            matrix = matrix[is_valid]
            norm2 = norm2[is_valid]
        self.rows = table
        self.matrix = matrix
        self.norm2 = norm2

    def __len__(self) -> int:
        return len(self.rows)

    def unit(
        self, dtype: type = np.float64, rows: np.ndarray | slice = np.s_[:]
    ) -> np.ndarray:
        """Return the L2-normalized vectors of the selected rows (all rows by default)."""
        matrix = self.matrix[rows]
        return np.divide(
            matrix,
            np.sqrt(self.norm2[rows])[:, None],
            out=np.empty(matrix.shape, dtype),
        )

    def has_floats(self) -> bool:
        """Return whether the vectors are stored as floats rather than int8."""
        return self.matrix.dtype.kind == "f"

    def counts(self) -> np.ndarray | None:
        """Return the vectors as int8, or ``None`` if the cast would be lossy."""
        counts = as_bytes(self.matrix)
        return (
            counts
            if counts is self.matrix or np.array_equal(counts, self.matrix)
            else None
        )


def iter_vector_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, VectorBlock]]:
    """Yield the valid vectors of a task's batches as ``(space, block)`` pairs of bounded size."""
    for batch in batches:
        for start in range(0, len(batch), VECTOR_BATCH_SIZE):
            for space, rows in split_by_column(
                pa.table(batch.slice(start, VECTOR_BATCH_SIZE)), "space"
            ):
                block = VectorBlock(rows)
                if len(block):
                    yield space, block
    release_memory()


def _rows_to_binary(matrix: np.ndarray) -> pa.FixedSizeBinaryArray:
    width = matrix.shape[1] * matrix.itemsize
    return pa.Array.from_buffers(
        pa.binary(width), len(matrix), [None, pa.py_buffer(matrix)]
    )


def to_binary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each valid ``vector`` as a binary value, dropping rows with invalid vectors.

    Count vectors are stored as int8 with their squared norm as ``sort_key``. Others stay float32 with ``sort_key`` 0.
    """
    for _, block in iter_vector_blocks(batches):
        counts = as_bytes(block.matrix)
        is_count_vector = (counts == block.matrix).all(axis=1)
        sort_keys = np.where(is_count_vector, block.norm2, 0).astype(np.int64)
        for mask, matrix in (
            (is_count_vector, counts),
            (~is_count_vector, block.matrix.astype(np.float32, copy=False)),
        ):
            if mask.any():
                rows = block.rows.drop_columns("vector").filter(mask)
                rows = rows.append_column(
                    "vector", _rows_to_binary(matrix[mask]).cast(pa.binary())
                )
                yield from rows.append_column(
                    "sort_key", pa.array(sort_keys[mask])
                ).to_batches()


def from_binary(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Decode ``to_binary`` output into separate count and float batches, each with its middle row's ``sort_key``."""
    is_count_vector = batch["sort_key"].to_numpy() > 0
    for mask, dtype in (
        (is_count_vector, np.dtype(np.int8)),
        (~is_count_vector, np.dtype(np.float32)),
    ):
        if len(rows := batch.take(np.flatnonzero(mask))):
            offsets = (
                np.append(0, pc.binary_length(rows["vector"])).cumsum()
                // dtype.itemsize
            )
            vectors = pa.ListArray.from_arrays(
                offsets, np.frombuffer(rows["vector"].buffers()[-1], dtype, offsets[-1])
            )
            mid_sort_key = rows["sort_key"][len(rows) // 2].as_py()
            yield mid_sort_key, rows.drop_columns(["vector", "sort_key"]).append_column(
                "vector", vectors
            )


def _drain_and_concat_blocks(blocks: list[VectorBlock]) -> VectorBlock:
    """Concatenate blocks into one and clear the input list."""
    merged = copy(blocks[0])
    merged.rows = pa.concat_tables(block.rows for block in blocks).combine_chunks()
    merged.matrix = np.concatenate([block.matrix for block in blocks])
    merged.norm2 = np.concatenate([block.norm2 for block in blocks])
    blocks.clear()
    return merged


def _coalesce_blocks(
    blocks: Iterable[tuple[str, VectorBlock]],
    term_spaces: Container[str],
    cone_spaces: Container[str],
) -> Iterator[tuple[str, VectorBlock]]:
    """Coalesce the blocks of spaces searched by terms or cones, since pruning only pays off on large blocks.

    Count blocks double in size up to a limit, so that score thresholds have tightened before a large one is scanned.
    """
    buffers, buffered_size, flushed_size = {}, 0, 0
    for space, block in blocks:
        if space in term_spaces and (counts := block.counts()) is not None:
            matrix = counts
            target_size = min(flushed_size, COUNT_BATCH_SIZE)
        elif space in cone_spaces and block.has_floats():
            matrix = block.matrix.copy()
            target_size = FLOAT_BATCH_SIZE
        else:
            yield space, block
            continue
        # ``take`` copies the rows, so the source batch can be freed.
        block.rows, block.matrix = (
            block.rows.drop_columns("vector").take(np.arange(len(block))),
            matrix,
        )
        buffers.setdefault((space, matrix.dtype), []).append(block)
        buffered_size += matrix.size
        if buffered_size >= target_size:
            yield from (
                (space_key, _drain_and_concat_blocks(buffer))
                for (space_key, _), buffer in buffers.items()
            )
            buffers, buffered_size, flushed_size = {}, 0, flushed_size + buffered_size
            release_memory()
    yield from (
        (space_key, _drain_and_concat_blocks(buffer))
        for (space_key, _), buffer in buffers.items()
    )


def _rank_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _rank_duplicates(entries: VectorBlock, keys: Sequence[str]) -> np.ndarray:
    """Return each entry's zero-based rank by key among identical vectors in the same chunk of the block."""
    ranks = np.empty(len(entries), dtype=np.int64)
    for start in range(0, len(entries), VECTOR_BATCH_SIZE):
        matrix = entries.matrix[start : start + VECTOR_BATCH_SIZE]
        group_ids = _rows_to_binary(matrix).dictionary_encode().indices
        grouped = (
            entries.rows.select(keys)
            .slice(start, len(matrix))
            .append_column("_group", group_ids)
        )
        order = pc.sort_indices(
            grouped, [(name, "ascending") for name in ("_group", *keys)]
        ).to_numpy()
        ranks[start + order] = _rank_in_runs(group_ids.to_numpy()[order])
    return ranks


class _TopKAccumulator:
    """Tracks the running top-``k`` entries for each query in a block."""

    def __init__(self, queries: VectorBlock, k: int, keys: Sequence[str]):
        self.queries, self.k, self.keys = queries, k, keys
        self.terms = QueryTerms(queries.matrix)
        self.norms = np.sqrt(queries.norm2)
        self.bundle_sizes = BundleSizeTuner()
        self.n_dense = np.count_nonzero(self.terms.n_terms == 0)
        self.wants_cones = (
            self.n_dense >= QUERIES_TO_SEARCH_CONES and k <= MAX_HITS_BY_CONES
        )
        # Tolerance for the error of two float32 cosines plus one rounding step.
        self.margin = np.float32(2e-6 + 2.4e-7 * queries.matrix.shape[1])
        self.score_to_beat = np.full(len(queries), -2.0, dtype=np.float32)
        # The sorted top-k pairs, followed by any pairs added since the last sort.
        self.pairs: list[pa.Table] = []
        self.n_unsorted = 0
        # Number of entries that have been compared with every query.
        self.n_seen = 0

    @cached_property
    def _cell_words(self) -> np.ndarray:
        """The queries' ``cell_bits``, transposed to one row per bitmap word."""
        return np.ascontiguousarray(
            as_padded_matrix(self.queries.rows["cell_bits"], 0).T
        )

    def visitors(self, cell_id: int | None) -> np.ndarray:
        """Return the indices of the queries that probe a cell, or of all queries if ``cell_id`` is ``None``."""
        if cell_id is None:
            return np.arange(len(self.queries))
        word, bit = divmod(cell_id, CELLS_PER_WORD)
        return np.flatnonzero(self._cell_words[word : word + 1] >> bit & 1)

    def _hopeful(
        self, query_indices: np.ndarray, unit_entries: np.ndarray
    ) -> np.ndarray:
        """Prefilter to queries whose threshold any entry could reach, at half the cost of candidate generation."""
        active_indices = []
        for chunk in split_evenly(query_indices, SCORE_TILE_SIZE):
            unit_queries = self.queries.unit(np.float32, chunk).T
            max_scores = np.max(
                [
                    (tile @ unit_queries).max(axis=0)
                    for tile in split_evenly(unit_entries, SCORE_TILE_SIZE)
                ],
                axis=0,
            )
            active_indices.append(
                chunk[max_scores >= self.score_to_beat[chunk] - self.margin]
            )
        return np.concatenate(active_indices)

    def _contenders(
        self, query_indices: np.ndarray, unit_entries: np.ndarray
    ) -> Iterator[IndexPairs]:
        """Yield the (query, entry) index pairs that could be in the top-k, based on float32 scores.

        Entries are assigned to groups round-robin. A query's ``k``-th largest group maximum is a tight lower
        bound on its ``k``-th best score, so only the groups that reach this bound are scanned.
        """
        n_entries = len(unit_entries)
        n_groups = min(max(n_entries // ENTRIES_PER_GROUP, 8 * self.k), n_entries)
        padded = np.pad(
            unit_entries, ((0, -n_entries % n_groups), (0, 0)), constant_values=np.nan
        )
        for chunk in map(
            query_indices.__getitem__, row_slices(len(query_indices), n_entries)
        ):
            scores = (self.queries.unit(np.float32, chunk) @ padded.T).reshape(
                -1, len(padded) // n_groups, n_groups
            )
            maxima = np.fmax.reduce(scores, axis=1)
            thresholds = self.score_to_beat[chunk]
            if n_groups > self.k:
                thresholds = np.maximum(
                    thresholds, np.partition(maxima, -self.k, axis=1)[:, -self.k]
                )
            thresholds = (thresholds - self.margin)[:, None]
            query_idx, group_idx = np.nonzero(maxima >= thresholds)
            pair_idx, member_idx = np.nonzero(
                scores[query_idx, :, group_idx] >= thresholds[query_idx]
            )
            yield chunk[query_idx[pair_idx]], member_idx * n_groups + group_idx[
                pair_idx
            ]

    def _contenders_by_terms(
        self,
        query_indices: np.ndarray,
        counts: np.ndarray,
        norms: np.ndarray,
        eligible: np.ndarray,
    ) -> Iterator[IndexPairs]:
        """Like ``_contenders``, for sparse queries and entries that are small-integer count vectors.

        Scores stay scaled by the query's norm. A dot product never exceeds the product of the two norms, so
        only the entries with the largest norms need int16 sums.
        """
        thresholds = ((self.score_to_beat - self.margin) * self.norms).astype(
            np.float32
        )
        eligible = eligible[np.argsort(norms[eligible], kind="stable")]
        fits_int8 = (
            norms[eligible] * self.norms[self.terms.n_terms > 0].max()
            < np.iinfo(np.int8).max
        )
        for dtype, entry_indices in (
            (np.int8, eligible[fits_int8]),
            (np.int16, eligible[~fits_int8]),
        ):
            if len(entry_indices):
                sums = TermSums(self.terms, counts, norms, entry_indices, dtype)
                for query_idx, entry_idx in sums.contenders(
                    query_indices,
                    self.bundle_sizes,
                    thresholds,
                    self.margin * self.norms,
                    self.k,
                ):
                    yield query_idx, entry_indices[entry_idx]

    def _contenders_by_cones(
        self, query_indices: np.ndarray, cones: ConeIndex
    ) -> Iterator[IndexPairs]:
        """Like ``_contenders``, but score each query only against the cones that could contain a hit."""
        for chunk in split_evenly(query_indices, ROW_BATCH_SIZE):
            unit_queries = self.queries.unit(np.float32, chunk)
            for query_idx, entry_idx in cones.contenders(
                unit_queries, self.score_to_beat[chunk], self.k, self.margin
            ):
                yield chunk[query_idx], entry_idx

    def _screen(
        self,
        query_indices: np.ndarray,
        entries: VectorBlock,
        eligible: np.ndarray,
        cones: ConeIndex | None,
    ) -> Iterator[IndexPairs]:
        """Yield candidate pairs from the eligible entries, using the cheapest strategy that applies to each query."""
        has_terms = self.terms.n_terms[query_indices] > 0
        if has_terms.any() and (counts := entries.counts()) is not None:
            yield from self._contenders_by_terms(
                query_indices[has_terms], counts, np.sqrt(entries.norm2), eligible
            )
            query_indices = query_indices[~has_terms]
        if (
            cones
            and len(cones) >= CONES_PER_HIT * self.k
            and len(query_indices) >= QUERIES_TO_SEARCH_CONES
        ):
            yield from self._contenders_by_cones(query_indices, cones)
        elif len(query_indices):
            for chunk in split_evenly(eligible, VECTOR_BATCH_SIZE):
                unit_entries = entries.unit(np.float32, chunk)
                is_warmed_up = self.n_seen >= WARMUP_BLOCKS * self.k * len(chunk)
                for query_idx, entry_idx in self._contenders(
                    (
                        self._hopeful(query_indices, unit_entries)
                        if is_warmed_up
                        else query_indices
                    ),
                    unit_entries,
                ):
                    yield query_idx, chunk[entry_idx]

    def _exact_scores(
        self, query_idx: np.ndarray, entries: VectorBlock, entry_idx: np.ndarray
    ) -> np.ndarray:
        cosines = np.empty(len(query_idx))
        for chunk in row_slices(len(query_idx), entries.matrix.shape[1]):
            left = self.queries.matrix[query_idx[chunk]]
            right = entries.matrix[entry_idx[chunk]]
            cosines[chunk] = np.einsum("ij,ij->i", left, right, dtype=np.float64)
        cosines /= np.sqrt(self.queries.norm2[query_idx] * entries.norm2[entry_idx])
        scale = 10.0**SCORE_DECIMALS
        return np.trunc(cosines * scale + np.copysign(0.5, cosines)) / scale + 0.0

    def consider(
        self,
        query_indices: np.ndarray,
        entries: VectorBlock,
        duplicate_ranks: np.ndarray,
        cones: ConeIndex | None = None,
    ) -> None:
        """Update the given queries' top-k from a block. Among duplicate vectors, only the ``k`` lowest keys qualify."""
        eligible = np.flatnonzero(duplicate_ranks < self.k)
        for query_idx, entry_idx in coalesce_pairs(
            self._screen(query_indices, entries, eligible, cones)
        ):
            self._enter(query_idx, entries, entry_idx)
        if len(query_indices) == len(self.queries):
            self.n_seen += len(eligible)

    def _enter(
        self, query_idx: np.ndarray, entries: VectorBlock, entry_idx: np.ndarray
    ) -> None:
        """Buffer pairs with exact scores. Prune and raise thresholds once new pairs reach half the top-k capacity."""
        pairs = entries.rows.select(self.keys).take(entry_idx)
        pairs = pairs.append_column(
            "score", pa.array(self._exact_scores(query_idx, entries, entry_idx))
        )
        self.pairs.append(pairs.append_column("_query", pa.array(query_idx)))
        self.n_unsorted += len(pairs)
        if 2 * self.n_unsorted >= self.k * len(self.queries):
            self._keep_best()

    def _keep_best(self) -> pa.Table:
        order = [
            ("_query", "ascending"),
            ("score", "descending"),
            *[(key, "ascending") for key in self.keys],
        ]
        pairs, self.pairs = pa.concat_tables(self.pairs).combine_chunks(), []
        sorted_indices = pc.sort_indices(pairs, order).to_numpy()
        counts = np.bincount(pairs["_query"].to_numpy())
        starts = counts.cumsum() - counts
        full_queries = np.flatnonzero(counts >= self.k)
        self.score_to_beat[full_queries] = pairs["score"].to_numpy()[
            sorted_indices[starts[full_queries] + (self.k - 1)]
        ]
        n_kept = np.minimum(counts, self.k)
        is_top_k = np.tile([True, False], len(counts)).repeat(
            np.column_stack([n_kept, counts - n_kept]).ravel()
        )
        self.pairs, self.n_unsorted = [pairs.take(sorted_indices[is_top_k])], 0
        return self.pairs[0]

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield the top-k matches as batches with the entry keys, ``score``, ``query_id`` and ``k``."""
        if not self.pairs:
            return
        queries = self.queries.rows.select(["query_id", "k"]).combine_chunks()
        for batch in self._keep_best().to_batches(HIT_BATCH_SIZE):
            query_rows = queries.take(batch["_query"])
            pairs = (
                pa.table(batch)
                .drop_columns("_query")
                .append_column("query_id", query_rows["query_id"])
            )
            yield from pairs.append_column("k", query_rows["k"]).to_batches()


def _build_top_k_accumulators(
    queries: pa.Table, keys: Sequence[str]
) -> Iterator[_TopKAccumulator]:
    """Yield one accumulator per distinct ``k`` in a space's queries, keeping the vectors only in matrix form."""
    for k, rows in split_by_column(queries, "k"):
        if len(block := VectorBlock(rows)):
            block.rows = block.rows.drop_columns("vector")
            yield _TopKAccumulator(block, k, keys)


def _max_cone_search_k(accumulators: Iterable[_TopKAccumulator]) -> int:
    """Return the largest ``k`` that uses cone search in a space, or 0 if a cone index is not worth building."""
    eligible = [acc for acc in accumulators if acc.wants_cones]
    return (
        max(acc.k for acc in eligible)
        if sum(acc.n_dense for acc in eligible) >= QUERIES_TO_FORM_CONES
        else 0
    )


def _score_block(
    accumulators: Sequence[_TopKAccumulator],
    block: VectorBlock,
    keys: Sequence[str],
    has_cells: bool,
) -> None:
    """Score a block of entries against the queries of its space, updating their accumulators."""
    for cell_id, rows in (
        split_by_column(block.rows, "cell_id") if has_cells else [(None, block.rows)]
    ):
        if probes := [
            (acc, query_indices)
            for acc in accumulators
            if len(query_indices := acc.visitors(cell_id))
        ]:
            entries = block if cell_id is None else VectorBlock(rows)
            duplicate_ranks = _rank_duplicates(entries, keys)
            cones = None
            if (
                not has_cells
                and entries.has_floats()
                and (max_k := _max_cone_search_k(accumulators))
            ):
                cones = ConeIndex(
                    partial(entries.unit, np.float32),
                    np.flatnonzero(duplicate_ranks < max_k),
                )
            for acc, query_indices in probes:
                acc.consider(
                    query_indices,
                    entries,
                    duplicate_ranks,
                    cones if acc.wants_cones else None,
                )


def find_top_k_matches(
    queries: pa.Table, entries: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-``k`` entries in its space by rounded cosine similarity, breaking ties by lowest key.

    Queries with ``cell_bits`` are compared only with entries whose ``cell_id`` is set in that bitmap.
    """
    accumulators_by_space = {
        space: list(_build_top_k_accumulators(rows, keys))
        for space, rows in split_by_column(queries, "space")
    }
    release_memory()
    has_cells = "cell_bits" in queries.column_names
    blocks = iter_vector_blocks(entries)
    term_spaces = {
        space
        for space, accumulators in accumulators_by_space.items()
        if any(acc.terms.n_terms.any() for acc in accumulators)
    }
    cone_spaces = {
        space
        for space, accumulators in accumulators_by_space.items()
        if _max_cone_search_k(accumulators)
    }
    for space, block in (
        blocks if has_cells else _coalesce_blocks(blocks, term_spaces, cone_spaces)
    ):
        _score_block(accumulators_by_space.get(space, []), block, keys, has_cells)
        # Free this block so that its memory can be reused to coalesce the next one.
        del block
    for accumulators in accumulators_by_space.values():
        for acc in accumulators:
            yield from acc.matches()
