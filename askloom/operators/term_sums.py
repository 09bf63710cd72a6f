"""Candidate search over sparse count vectors, using integer sums and upper-bound pruning.

A count-based embedder maps a short text to a few *terms*: vector slots that are added or subtracted.
Its dot products with many index entries are then sums of a few rows of bytes, which are exact and much faster
than a dense matrix product.

Terms common to many queries form a shared prefix (*stem*), which is summed once for all of them. Entries of
similar norm are grouped into *bundles*, where each term is bounded by its maximum contribution to any entry. The
bounds are summed sixteen bundles at a time, and only bundles that reach a query's threshold are scored exactly.
Higher thresholds allow larger bundles, so the cost per pair falls as the index grows.
"""

from collections.abc import Generator, Iterable, Iterator

import numpy as np

from askloom.operators.term_bits import (
    FIELDS_PER_WORD,
    GOAL,
    MAX_STEP,
    pack_fields,
    pack_flags,
    reach_goal,
    find_set_bits,
)

# Summing one term costs about as much as multiplying this many slots.
SLOTS_PER_TERM = 3
# A sum of this many one-byte terms cannot overflow two bytes.
MAX_TERMS = 255
# Sized so that a strip of entries and its sums fit in a core's cache together.
ENTRIES_PER_STRIP, SUMS_AT_ONCE = 1_024, 1 << 18
ROWS_PER_TRANSPOSE_BATCH = 128
# Splitting a query into terms takes several times the memory of its vector, so queries are split in batches.
QUERY_BATCH_SIZE = 512
# Batch sizes for summing words of packed bounds, and for checking or scoring pairs.
WORDS_AT_ONCE, PAIRS_AT_ONCE = 20_000, 1 << 15
# Minimum number of queries needed to create a shared prefix, and to extend one.
MIN_SHARERS, MIN_BRANCH = 32, 256
# Approximate overhead, measured in pairs, of gathering an entry into its bundle and of setting up a tile.
PAIRS_PER_PICK, PAIRS_PER_TILE = 100, 1_000_000
# Bounds are too loose to prune well if a query has more residual (non-prefix) terms than this.
MAX_RESIDUAL_TERMS = 10
# Bundles grow, up to a limit, while few survive pruning per word of bounds, and shrink when many do.
FEW_OPENED = 0.012
MANY_OPENED = 0.05
MAX_BUNDLE = 8
# Above this survival rate, an exhaustive scan of all pairs is cheaper.
TOO_MANY_OPENED = 0.5
# Bucket boundaries for entry norms. Entries in the same bucket share a bundle size.
NORM_BUCKETS = np.geomspace(1, 128, 96)
# Thresholds are rounded down to this many levels, so that queries can share minimum passing dot products.
THRESHOLD_LEVELS = 32
# A bundle's required sum is lowered by more than the float32 rounding error, and clipped to below ``N_NEEDS``.
ROUNDING, N_NEEDS = 1e-3, 128
# Thresholds are raised immediately if a strip yields more than this many surplus candidates per query.
MAX_SURPLUS = 16

# Parallel arrays of query indices and entry indices.
IndexPairs = tuple[np.ndarray, np.ndarray]
# A slice of queries, sorted by descending residual term count, and the ``steps`` of their residual terms.
TermBatch = tuple[slice, list[np.ndarray]]


def as_bytes(values: np.ndarray) -> np.ndarray:
    """Cast to int8. Only small integers keep their value."""
    with np.errstate(invalid="ignore"):
        return values.astype(np.int8, copy=False)


def split_evenly(items: np.ndarray, max_size: int) -> Iterator[np.ndarray]:
    """Split the items into the fewest similarly sized batches of at most ``max_size`` each."""
    n_batches = -(-len(items) // max_size)
    return (
        items[i * len(items) // n_batches : (i + 1) * len(items) // n_batches]
        for i in range(n_batches)
    )


def coalesce_pairs(batches: Iterable[IndexPairs]) -> Iterator[IndexPairs]:
    """Merge small batches of pairs into non-empty batches of roughly ``PAIRS_AT_ONCE``."""
    buffer, n_pairs = [], 0
    for pairs in batches:
        buffer.append(pairs)
        n_pairs += len(pairs[0])
        if n_pairs >= PAIRS_AT_ONCE:
            yield tuple(np.hstack(buffer))
            buffer, n_pairs = [], 0
    if n_pairs:
        yield tuple(np.hstack(buffer))


def _group_by_label(labels: np.ndarray, items: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return dict(
        zip(unique_labels.tolist(), np.split(items[order], starts)[1:], strict=True)
    )


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths.cumsum() + lengths, lengths
    )


def _transpose(matrix: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Write the transpose to ``out``, in batches of rows small enough to stay in the L1 cache."""
    for start in range(0, len(matrix), ROWS_PER_TRANSPOSE_BATCH):
        out[:, start : start + ROWS_PER_TRANSPOSE_BATCH] = matrix[
            start : start + ROWS_PER_TRANSPOSE_BATCH
        ].T
    return out


def _signed_slot_flags(counts: np.ndarray) -> np.ndarray:
    """Return each vector's mask of positive slots, followed by its mask of negative slots."""
    return np.hstack([counts > 0, counts < 0])


def _find_shared_prefixes(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The empty stem and then the others, from splitting some queries again and again by their commonest term."""
    n_slots = matrix.shape[1]

    def count_terms(row_ids: np.ndarray) -> np.ndarray:
        batch_counts = (
            _signed_slot_flags(matrix[batch]).sum(axis=0)
            for batch in split_evenly(row_ids, QUERY_BATCH_SIZE)
        )
        return sum(batch_counts, np.zeros(2 * n_slots, dtype=int))

    prefixes = [np.zeros(2 * n_slots, dtype=bool)]
    stack = [(rows, count_terms(rows))]
    while stack:
        rows, term_counts = stack.pop()
        is_shared = term_counts == len(rows)
        term = np.where(is_shared, 0, term_counts).argmax()
        if MIN_BRANCH <= term_counts[term] < len(rows):
            has_term = (
                matrix[rows, term] > 0
                if term < n_slots
                else matrix[rows, term - n_slots] < 0
            )
            branch_counts = count_terms(rows[has_term])
            stack += [
                (rows[has_term], branch_counts),
                (rows[~has_term], term_counts - branch_counts),
            ]
        elif len(rows) >= MIN_SHARERS and is_shared.any():
            prefixes.append(is_shared)
    return np.array(prefixes)


def _is_sparse(matrix: np.ndarray) -> np.ndarray:
    """Check whether each vector holds int8 counts with so few terms that summing is cheaper than multiplying."""
    counts = as_bytes(matrix)
    max_terms = min(matrix.shape[1] // SLOTS_PER_TERM, MAX_TERMS)
    return (counts == matrix).all(axis=1) & (
        np.abs(counts, dtype=np.int16).sum(axis=1) <= max_terms
    )


def _to_term_lists(counts: np.ndarray) -> np.ndarray:
    """Convert each vector to a row of term IDs. ID 0 is padding, followed by the negative and then the positive slots."""
    row, slot = np.nonzero(counts)
    count = counts[row, slot]
    n_slots = counts.shape[1]
    n_terms = np.bincount(np.repeat(row, np.abs(count)), minlength=len(counts))
    terms = np.zeros((len(counts), n_terms.max()), np.min_scalar_type(2 * n_slots))
    terms[np.arange(terms.shape[1]) < n_terms[:, None]] = np.repeat(
        1 + slot + n_slots * (count > 0), np.abs(count)
    )
    return terms


class QueryTerms:
    """A block of queries, each split into a shared prefix (``stem``) and residual terms (``own``).

    ``n_terms`` is 0 for a query that has non-integer values or too many terms.
    """

    def __init__(self, matrix: np.ndarray):
        is_sparse = np.concatenate(
            [_is_sparse(batch) for batch in split_evenly(matrix, QUERY_BATCH_SIZE)]
        )
        prefix_flags = _find_shared_prefixes(matrix, np.flatnonzero(is_sparse)).astype(
            np.float32
        )
        self.n_slots = matrix.shape[1]
        self.stems = np.subtract(*np.hsplit(prefix_flags, 2)).astype(np.int16)
        self.stem = np.zeros(len(matrix), np.intp)
        max_repeats = np.zeros(len(matrix), np.intp)
        residual_terms = []
        for batch in split_evenly(np.arange(len(matrix)), QUERY_BATCH_SIZE):
            counts = as_bytes(matrix[batch]) * is_sparse[batch, None]
            # Assign each query the prefix that leaves the fewest residual terms.
            self.stem[batch] = (
                2 * (_signed_slot_flags(counts) @ prefix_flags.T)
                - prefix_flags.sum(axis=1)
            ).argmax(axis=1)
            residual = counts - self.stems[self.stem[batch]]
            max_repeats[batch] = np.abs(residual).max(axis=1)
            residual_terms.append(_to_term_lists(residual))
        width = max(terms.shape[1] for terms in residual_terms)
        self.own = np.vstack(
            [
                np.pad(terms, ((0, 0), (0, width - terms.shape[1])))
                for terms in residual_terms
            ]
        )
        self.stem_terms, self.n_own = _to_term_lists(self.stems), np.count_nonzero(
            self.own, axis=1
        )
        self.n_terms = (self.n_own + 1) * is_sparse
        # Queries share a ``kind`` if they have the same prefix and the same maximum repeat count of a residual term.
        kinds, self.kind = np.unique(
            max_repeats * len(self.stems) + self.stem, return_inverse=True
        )
        self.repeats_of_kind, self.stem_of_kind = np.divmod(
            kinds.astype(np.int32), len(self.stems)
        )

    def steps(self, sorted_query_ids: np.ndarray) -> list[np.ndarray]:
        """Return the term IDs to add at each step: the prefixes, then the first residual terms, and so on.

        Queries must be sorted by descending residual term count, as each step omits those with no terms left.
        """
        residual_terms = self.own.take(sorted_query_ids, 0)[
            :, : self.n_own[sorted_query_ids[0]]
        ].T.astype(np.intp, order="C")
        return [
            1 + 2 * self.n_slots + self.stem[sorted_query_ids],
            *(terms[: np.count_nonzero(terms)] for terms in residual_terms),
        ]


class BundleSizeTuner:
    """Adapts the bundle size of each norm bucket during a search. This affects only performance, not results."""

    def __init__(self):
        self.sizes = np.ones(len(NORM_BUCKETS) + 1, dtype=int)

    def at(self, norm: float) -> int:
        """Return the bundle size for entries with at least this norm."""
        return int(self.sizes[NORM_BUCKETS.searchsorted(norm)])

    def learn(self, norm: float, survival_rate: float) -> None:
        """Update sizes from the number of surviving bundles per word. Larger norms never get smaller bundles."""
        bucket = NORM_BUCKETS.searchsorted(norm)
        size = self.at(norm)
        if survival_rate < FEW_OPENED:
            self.sizes[bucket:] = np.maximum(
                self.sizes[bucket:], min(size + 1, MAX_BUNDLE)
            )
        elif survival_rate > MANY_OPENED:
            self.sizes[: bucket + 1] = np.minimum(
                self.sizes[: bucket + 1], max(size - 1, 1)
            )


def _add_up(by_term: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    sums = by_term.take(steps[0], 0)
    for terms in steps[1:]:
        sums[: len(terms)] += by_term.take(terms, 0)
    return sums


def _quantize_thresholds(
    thresholds: np.ndarray, n_levels: int = THRESHOLD_LEVELS
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted levels sampled from the thresholds, and the index of the level each threshold rounds down to."""
    levels = np.sort(thresholds)[:: -(-len(thresholds) // n_levels)]
    return levels, levels.searchsorted(thresholds, "right") - 1


class TermSums:
    """Computes dot products between ``QueryTerms`` and the given ``rows`` of counts, which are sorted by norm.

    Entries are identified by their index in ``rows``. All dot products must fit in ``dtype``.
    """

    def __init__(
        self,
        queries: QueryTerms,
        counts: np.ndarray,
        norms: np.ndarray,
        rows: np.ndarray,
        dtype: type,
    ):
        self.queries = queries
        self.counts = counts
        self.rows = rows
        self.dtype = dtype
        self.norms = norms[rows].astype(np.float32)

    def _counts_of(self, entries: np.ndarray) -> np.ndarray:
        return self.counts.take(self.rows[entries], 0).astype(self.dtype, copy=False)

    def _by_term(self, strip: np.ndarray) -> np.ndarray:
        """Build a lookup table with a row per term and prefix, holding its contribution to each entry's dot product."""
        n_slots = self.queries.n_slots
        table = np.empty(
            (1 + 2 * n_slots + len(self.queries.stems), len(strip)), self.dtype
        )
        table[0] = 0
        positive_rows = _transpose(
            self._counts_of(strip), table[1 + n_slots : 1 + 2 * n_slots]
        )
        np.negative(positive_rows, out=table[1 : 1 + n_slots])
        table[1 + 2 * n_slots :] = sum(
            table.take(terms, 0) for terms in self.queries.stem_terms.T
        )
        return table

    def _added(
        self,
        query_ids: np.ndarray,
        entries: np.ndarray,
        thresholds: np.ndarray,
        margins: np.ndarray,
        k: int,
    ) -> Iterator[IndexPairs]:
        """Score every query against every entry and yield the pairs that reach their threshold.

        Queries must be sorted by descending residual term count.
        """
        if not len(query_ids) or not len(entries):
            return
        queries = self.queries
        int_info = np.iinfo(self.dtype)
        batches = list(
            split_evenly(
                np.arange(len(query_ids)),
                SUMS_AT_ONCE // min(len(entries), ENTRIES_PER_STRIP),
            )
        )
        batches = [
            (positions, query_ids[positions], queries.steps(query_ids[positions]))
            for positions in batches
        ]
        for strip in split_evenly(entries, ENTRIES_PER_STRIP):
            by_term, norms, (levels, level_idx) = (
                self._by_term(strip),
                self.norms[strip],
                _quantize_thresholds(thresholds[query_ids]),
            )
            min_dots = (
                np.ceil(levels[:, None] * norms)
                .clip(int_info.min, int_info.max)
                .astype(int_info.dtype)
            )
            for positions, batch, steps in batches:
                dots = _add_up(by_term, steps)
                candidate_bits = pack_flags(
                    (dots >= min_dots.take(level_idx[positions], 0)).reshape(1, -1)
                )
                if np.bitwise_count(candidate_bits).sum() > (MAX_SURPLUS + k) * len(
                    batch
                ):
                    scores = dots / norms
                    thresholds[batch] = np.maximum(
                        thresholds[batch],
                        np.partition(scores, -k, axis=1)[:, -k] - margins[batch],
                    )
                    candidate_bits = pack_flags(
                        (scores >= thresholds[batch, None]).reshape(1, -1)
                    )
                candidate_idx = find_set_bits(candidate_bits)
                row, column = np.divmod(candidate_idx, len(strip))
                meets_threshold = (
                    dots.take(candidate_idx) / norms[column]
                    >= thresholds[pair_queries := batch[row]]
                )
                yield pair_queries[meets_threshold], strip[column[meets_threshold]]

    def _bounds(
        self,
        query_ids: np.ndarray,
        bundles: np.ndarray,
        by_term: np.ndarray,
        thresholds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return packed upper bounds (one field per bundle), each query's start row, and the maximum start value.

        The first rows hold each term's maximum contribution, capped at ``MAX_STEP``. A start row holds the prefix
        plus any possible excess over that cap, offset so that the query's required sum equals ``GOAL``.
        """
        queries = self.queries
        excess = np.empty(bundles.T.shape, np.int32)
        low, high = np.zeros((2, len(bundles), queries.n_slots), self.dtype)
        for position, counts in enumerate(map(self._counts_of, bundles.T)):
            capped = counts.clip(-MAX_STEP, MAX_STEP)
            low = np.minimum(low, capped)
            high = np.maximum(high, capped)
            excess[position] = np.abs(counts - capped).sum(axis=1, dtype=np.int32)
        term_bounds = np.zeros((1 + 2 * queries.n_slots, len(bundles)), np.int8)
        _transpose(np.hstack([-low, high]), term_bounds[1:])
        by_prefix = (
            by_term[len(term_bounds) :]
            .reshape(-1, *bundles.shape)
            .swapaxes(1, 2)
            .astype(np.int32, order="C")
        )
        by_kind = (
            by_prefix[queries.stem_of_kind]
            + queries.repeats_of_kind[:, None, None] * excess
        ).max(axis=1)
        required_sums = (
            np.ceil(thresholds[query_ids] * self.norms[bundles[0, 0]] - ROUNDING)
            .clip(0, N_NEEDS - 1)
            .astype(np.intp)
        )
        is_used = (
            np.bincount(start_keys := queries.kind[query_ids] * N_NEEDS + required_sums)
            > 0
        )
        kind, required_sum = np.divmod(
            np.flatnonzero(is_used).astype(np.int32), N_NEEDS
        )
        starts = (by_kind[kind] + (GOAL - required_sum)[:, None]).clip(0, GOAL)
        start_rows = (len(term_bounds) - 1 + is_used.cumsum())[start_keys]
        return (
            np.vstack([pack_fields(term_bounds), pack_fields(starts)]),
            start_rows,
            int(starts.max()),
        )

    def _opened(
        self,
        query_ids: np.ndarray,
        bundle_ids: np.ndarray,
        bundles: np.ndarray,
        by_term: np.ndarray,
        thresholds: np.ndarray,
    ) -> IndexPairs:
        """Score one bundle per query exactly. Return the passing pairs, with entries as flat indices into ``bundles``.

        Queries must be sorted by descending residual term count.
        """
        n_bundles, size = bundles.shape
        steps = [
            terms * n_bundles + bundle_ids[: len(terms)]
            for terms in self.queries.steps(query_ids)
        ]
        scores = _add_up(by_term.reshape(-1, size), steps) / self.norms[bundles].take(
            bundle_ids, 0
        )
        row, column = np.divmod(
            np.flatnonzero(scores.ravel() >= thresholds.take(query_ids).repeat(size)),
            size,
        )
        return query_ids[row], bundle_ids[row] * size + column

    def _bundled(
        self,
        query_ids: np.ndarray,
        batches: list[TermBatch],
        strip: np.ndarray,
        size: int,
        thresholds: np.ndarray,
    ) -> Generator[IndexPairs, None, tuple[np.ndarray, float]]:
        """Yield the passing pairs in a strip of entries, pruning in bundles of the given ``size``.

        Returns the queries that were skipped because pruning is ineffective for them, and the number of
        bundles that reached a threshold per word of bounds.
        """
        bundles = np.pad(
            strip, (0, -len(strip) % (size * FIELDS_PER_WORD)), "edge"
        ).reshape(-1, size)
        by_term = self._by_term(bundles.ravel())
        n_words = len(bundles) // FIELDS_PER_WORD
        packed_bounds, start_rows, max_start = self._bounds(
            query_ids, bundles, by_term, thresholds
        )
        is_skipped = np.zeros(len(query_ids), dtype=bool)
        survivor_counts = []

        def iter_surviving_words() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for positions, steps in batches:
                words = reach_goal(
                    packed_bounds, start_rows[positions], steps, max_start
                ).ravel()
                words = words.take(nonzero_idx := (words != 0).nonzero()[0])
                survivor_counts.append(int(np.bitwise_count(words).sum()))
                if survivor_counts[-1] > TOO_MANY_OPENED * n_words * (
                    positions.stop - positions.start
                ):
                    is_skipped[positions] = True
                else:
                    yield nonzero_idx + positions.start * n_words, words.view(np.int64)

        for nonzero_idx, words in coalesce_pairs(iter_surviving_words()):
            word_idx, field_idx = np.divmod(find_set_bits(words) >> 2, FIELDS_PER_WORD)
            query_positions, bundle_ids = np.divmod(
                nonzero_idx[word_idx] * FIELDS_PER_WORD + field_idx, len(bundles)
            )
            pair_queries, offsets = self._opened(
                query_ids[query_positions], bundle_ids, bundles, by_term, thresholds
            )
            yield pair_queries[offsets < len(strip)], strip[
                offsets[offsets < len(strip)]
            ]
        return query_ids[is_skipped], sum(survivor_counts) / (len(query_ids) * n_words)

    def _pruned(
        self,
        query_ids: np.ndarray,
        sizes: BundleSizeTuner,
        thresholds: np.ndarray,
        margins: np.ndarray,
        k: int,
    ) -> Iterator[IndexPairs]:
        """Like ``_added`` over all entries, but prune most of them by bundle bounds. Thresholds must be positive."""
        batches = split_evenly(
            np.arange(len(query_ids)),
            WORDS_AT_ONCE * FIELDS_PER_WORD // ENTRIES_PER_STRIP,
        )
        batches = [
            (
                slice(int(batch[0]), int(batch[-1]) + 1),
                self.queries.steps(query_ids[batch])[1:],
            )
            for batch in batches
        ]
        remaining = np.arange(len(self.norms))
        while len(remaining):
            size = sizes.at(norm := self.norms[remaining[0]])
            strip = next(split_evenly(remaining, size * ENTRIES_PER_STRIP))
            skipped_ids, survival_rate = yield from self._bundled(
                query_ids, batches, strip, size, thresholds
            )
            yield from self._added(skipped_ids, strip, thresholds, margins, k)
            sizes.learn(norm, survival_rate)
            remaining = remaining[len(strip) :]

    def contenders(
        self,
        query_ids: np.ndarray,
        sizes: BundleSizeTuner,
        thresholds: np.ndarray,
        margins: np.ndarray,
        k: int,
    ) -> Iterator[IndexPairs]:
        """Yield the candidate pairs whose dot product reaches the query's threshold times the entry's norm.

        When many entries pass a threshold, as all do initially, it is raised in place to the ``k``-th best score
        minus the query's margin.
        """
        query_ids = query_ids[np.argsort(-self.queries.n_own[query_ids], kind="stable")]
        can_prune = (thresholds[query_ids] > 0) & (
            self.queries.n_own[query_ids] <= MAX_RESIDUAL_TERMS
        )
        if (np.count_nonzero(can_prune) - PAIRS_PER_PICK) * len(
            self.norms
        ) > PAIRS_PER_TILE:
            yield from self._pruned(query_ids[can_prune], sizes, thresholds, margins, k)
            query_ids = query_ids[~can_prune]
        yield from self._added(
            query_ids, np.arange(len(self.norms)), thresholds, margins, k
        )
