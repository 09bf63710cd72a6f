"""Per-task filtering and verification of bounded blocks of near-duplicate candidates.

Each text is summarized as a *parity bitmap* in which every feature toggles one bit. The Hamming distance between
two bitmaps is a lower bound on the number of differing features, so it prunes most pairs cheaply with no false
negatives.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from askloom.llm.buffers import iter_slices

_BITMAP_BITS_PER_FEATURE = 2
_MIN_BITMAP_BITS = 512
_EDGES_PER_BATCH = 50_000


class FeaturizedText(NamedTuple):
    """A text and the 64-bit hashes of its features."""

    text: str
    features: np.ndarray


class SimilarityMeasure(Protocol):
    """Interface for deciding whether two texts are near duplicates."""

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the hashed features of each text."""

    def slack(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of features in which near duplicates of the given sizes can differ."""

    def confirm(self, left: FeaturizedText, right: FeaturizedText) -> bool:
        """Return whether two texts are near duplicates."""


def parity_map(features: np.ndarray) -> bytes:
    """Return a power-of-two-sized bitmap in which each bit is the parity of the number of features mapped to it."""
    n_bits = (
        1
        << (
            max(_BITMAP_BITS_PER_FEATURE * len(features), _MIN_BITMAP_BITS) - 1
        ).bit_length()
    )
    return np.packbits(
        np.bincount((features & (n_bits - 1)).astype(np.int64), minlength=n_bits) & 1
    ).tobytes()


def _iter_candidate_pairs(
    sizes: np.ndarray,
    bitmaps: list[bytes],
    labels: np.ndarray,
    sides: np.ndarray,
    measure: SimilarityMeasure,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member of a size-sorted block with the later members that pass the bitmap filter, closest first.

    Members with the same label or side are not compared. The caller may merge ``labels`` during iteration.
    """
    width = 0
    for member in range(len(sizes) - 1):
        later = slice(member + 1, None)
        others = (
            member
            + 1
            + np.flatnonzero(
                (labels[later] != labels[member]) & (sides[later] != sides[member])
            )
        )
        if not len(others):
            continue
        if width != len(bitmaps[member]) // 8:
            width, start = len(bitmaps[member]) // 8, member
            words = (
                np.frombuffer(bitmap, np.uint64).reshape(-1, width)
                for bitmap in bitmaps[start:]
            )
            folded = np.array([np.bitwise_xor.reduce(rows) for rows in words])
        distances = np.bitwise_count(
            folded[others - start] ^ folded[member - start]
        ).sum(axis=1, dtype=np.int64)
        is_candidate = np.maximum(
            distances, sizes[others] - sizes[member]
        ) <= measure.slack(sizes[member], sizes[others])
        if is_candidate.any():
            yield member, others[is_candidate][np.argsort(distances[is_candidate])]


def _iter_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Group (block, size, node, label, side, payload) rows, already sorted by block, into columns per block."""
    for block, members in groupby(rows, itemgetter(0)):
        _, *numeric_columns, payloads = zip(
            *sorted(members, key=itemgetter(1, 2)), strict=True
        )
        yield block, *map(np.array, numeric_columns), payloads


def _extract_columns(batch: pa.RecordBatch) -> list[list]:
    return [
        batch[name].to_pylist() for name in ("block", "size", "node", "label", "side")
    ]


def confirm_blocks(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Yield edges between labels that form a spanning forest of each block's near-duplicate groups.

    A block always produces fewer edges than it has members.
    """

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            chunks = (
                map(FeaturizedText, texts.to_pylist(), measure.features(texts))
                for texts in iter_slices(batch["text"])
            )
            yield from zip(
                *_extract_columns(batch),
                (item for chunk in chunks for item in chunk),
                strict=True,
            )

    def to_record_batch(edges: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "other"]
        )

    edges = []
    for _, sizes, _, labels, sides, items in _iter_blocks(iter_rows()):
        bitmaps = [parity_map(item.features) for item in items]
        for member, candidates in _iter_candidate_pairs(
            sizes, bitmaps, labels, sides, measure
        ):
            for candidate in candidates:
                if labels[member] != labels[candidate] and measure.confirm(
                    items[member], items[candidate]
                ):
                    edges.append((labels[member], labels[candidate]))
                    labels[labels == labels[candidate]] = labels[member]
        if len(edges) >= _EDGES_PER_BATCH:
            yield to_record_batch(edges)
            edges = []
    yield to_record_batch(edges)


def screen_blocks(
    batches: Iterator[pa.RecordBatch], measure: SimilarityMeasure
) -> Iterator[pa.RecordBatch]:
    """Yield the members that may have a near duplicate in their block, based only on their ``parity`` bitmaps."""
    rows = (
        row
        for batch in batches
        for row in zip(
            *_extract_columns(batch), batch["parity"].to_pylist(), strict=True
        )
    )
    for block, sizes, nodes, labels, sides, bitmaps in _iter_blocks(rows):
        has_candidate = np.zeros(len(nodes), bool)
        for member, candidates in _iter_candidate_pairs(
            sizes, bitmaps, labels, sides, measure
        ):
            has_candidate[member] = has_candidate[candidates] = True
        members = {
            "block": np.full(len(nodes), block),
            "size": sizes,
            "node": nodes,
            "label": labels,
            "side": sides,
        }
        yield pa.record_batch(members).filter(has_candidate)
