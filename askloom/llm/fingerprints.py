"""Document fingerprints that embed edit distance into Hamming distance (Chakraborty, Goldenberg and Koucky, 2016).

A *random walk* scans a text from left to right. Each step emits the current character, and a random bit
determined by the step and the character decides whether to advance. All texts share those bits, so two walks
quickly resynchronize after an edit. A fingerprint samples a few bits at evenly spaced steps of several walks.
LSH bands over the samples generate candidate pairs, which are verified with the exact edit distance. Walks
diverge permanently after a few dozen edits, which is plausible for long texts, so bands over character n-grams
also generate candidates.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.llm.buffers import (
    code_points,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    random_uint64,
    to_struct_array,
    iter_slices,
    rolling_hashes,
)
from askloom.llm.frames import as_text, sliced_udf, with_struct_fields
from askloom.llm.linking import BLOCK_WEIGHT, group_columns, group_near_duplicates
from askloom.llm.matching import FeaturizedText

NUM_SAMPLES = 64
_PADDING_VALUE = 0
_RANDOM_TABLE_SIZE = 2**16
# With this many active texts or fewer, a plain loop is faster than vectorized operations.
_SMALL_BATCH_THRESHOLD = 12
_WALK_BATCH_BYTES = 12_000_000
_HEX_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_NGRAM_SIZE = 4
_BIGRAM_BUCKETS = 4_096
_COMPARISON_BATCH_SIZE = 2**20
_SENTINEL_CODE_POINT = 0x110000
# Near-duplicates share at least 76% of the n-grams used for banding. A band of 4 then matches with
# probability (76 / 124) ** 4, so all 64 bands miss for about 1 in 17,000 pairs.
_EDITED_NGRAMS_PERCENT = 24
_GRAM_BANDS, _GRAMS_PER_BAND = 64, 4


def _sampling_levels(n_chars: np.ndarray) -> np.ndarray:
    """Return levels at which samples ``2 ** level`` steps apart cover a walk, averaging two steps per character."""
    return np.ceil(
        np.log2(np.maximum((2 * n_chars + 6 * np.sqrt(n_chars)) / NUM_SAMPLES, 1))
    ).astype(np.int64)


@dataclass(frozen=True)
class Fingerprints:
    """A batch of fingerprints: each text's sampling level and its 4-bit samples, indexed by walk and step."""

    levels: np.ndarray
    samples: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Fingerprints":
        return Fingerprints(self.levels[rows], self.samples[rows])

    def at(self, levels: np.ndarray) -> np.ndarray:
        """Return the samples downsampled to the given coarser levels."""
        steps = np.minimum(
            np.arange(NUM_SAMPLES) << (levels - self.levels)[:, None, None], NUM_SAMPLES
        )
        padded = np.pad(
            self.samples, ((0, 0), (0, 0), (0, 1)), constant_values=_PADDING_VALUE
        )
        return np.take_along_axis(padded, steps, axis=2)

    def likeness(self, other: "Fingerprints") -> np.ndarray:
        """Return each row's fraction of matching samples, ignoring shared padding. All-padding rows score 1."""
        levels = np.maximum(self.levels, other.levels)
        left, right = self.at(levels), other.at(levels)
        n_compared = ((left != _PADDING_VALUE) | (right != _PADDING_VALUE)).sum(
            axis=(1, 2)
        )
        return 1 - (left != right).sum(axis=(1, 2)) / np.maximum(n_compared, 1)

    def to_strings(self) -> pa.Array:
        """Serialize to hex strings, with two digits for the level followed by one per sample."""
        digits = np.column_stack(
            [*np.divmod(self.levels, 16), self.samples.reshape(len(self.levels), -1)]
        )
        return to_binary_array(
            _HEX_DIGITS[digits].ravel(), np.arange(len(digits) + 1) * digits.shape[1]
        ).cast(pa.string())

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Fingerprints":
        """Deserialize the hex strings produced by ``to_strings``."""
        packed = np.array(
            [
                np.frombuffer(bytes.fromhex(string), np.uint8)
                for string in strings.to_pylist()
            ]
        )
        samples = np.stack(np.divmod(packed[:, 1:], 16), axis=2)
        return cls(
            packed[:, 0].astype(np.int64), samples.reshape(len(packed), -1, NUM_SAMPLES)
        )


def _hash_ngrams(text: str, ngram_size: int) -> np.ndarray:
    return rolling_hashes(
        np.pad(code_points(text).astype(np.uint64), (0, ngram_size - 1)), ngram_size
    )


def _count_bigrams(characters: np.ndarray) -> np.ndarray:
    """Count character bigrams by hash bucket. An edit removes at most two bigrams and adds at most two."""
    return np.bincount(
        (characters[:-1] * 251 + characters[1:]) % _BIGRAM_BUCKETS,
        minlength=_BIGRAM_BUCKETS,
    )


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance ``rows`` in place along their diagonals while the texts match. Texts must end in distinct sentinels."""
    active, window_size = np.arange(len(rows)), 1
    while len(active):
        window_size = min(8 * window_size, _COMPARISON_BATCH_SIZE // len(active) + 1)
        positions = rows[active, None] + np.arange(window_size)
        mismatches = left.take(positions, mode="clip") != right.take(
            positions + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        rows[active] += np.where(has_mismatch, mismatches.argmax(axis=1), window_size)
        active = active[~has_mismatch]


@dataclass(frozen=True)
class EditDistance:
    """Treats texts as near-duplicates if their edit distance is at most ``max_percent`` of the shorter length.

    ``max_edits``, if set, also caps the distance regardless of text length.
    """

    max_edits: int | None = None
    max_percent: int = 2

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's character n-gram hashes, one per character, including duplicates."""
        return [_hash_ngrams(text, _NGRAM_SIZE) for text in texts.to_pylist()]

    def slack(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return how many n-grams may differ between near-duplicates. An edit removes up to n and adds up to n."""
        return 2 * _NGRAM_SIZE * self.allowed(np.minimum(size, other_sizes))

    def allowed(self, n_chars: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance between near-duplicates whose shorter text has length ``n_chars``."""
        relative_limit = n_chars * self.max_percent // 100
        return (
            relative_limit
            if self.max_edits is None
            else np.minimum(self.max_edits, relative_limit)
        )

    def gram_bands(self, text: str, seed: int) -> np.ndarray:
        """Return LSH band hashes. Near-duplicates of any length share at least one with high probability.

        N-grams are rehashed into bins until none is empty, and each bin keeps the minimum hash from the first
        round that fills it (Dahlgaard, Knudsen and Thorup, 2017). Texts too short to allow an edit need no bands.
        """
        if not self.allowed(len(text)):
            return np.empty(0, np.int64)
        ngrams = np.sort(
            _hash_ngrams(text, max(_EDITED_NGRAMS_PERCENT // self.max_percent, 1))
        )
        # Make repeated n-grams distinct by occurrence index, so a few edits cannot dominate a repetitive text.
        ngrams += (np.arange(len(ngrams)) - np.searchsorted(ngrams, ngrams)).astype(
            np.uint64
        )
        empty_value = np.iinfo(np.uint64).max
        salt = random_uint64(seed, 1)
        min_hashes = np.full(_GRAM_BANDS * _GRAMS_PER_BAND, empty_value, np.uint64)
        while (is_empty := min_hashes == empty_value).any():
            ngrams = mix64(ngrams + salt)
            bins = (ngrams % len(min_hashes)).astype(np.int64)
            np.minimum.at(min_hashes, bins[is_empty[bins]], ngrams[is_empty[bins]])
        return mix64(min_hashes).reshape(_GRAM_BANDS, -1).sum(axis=1).view(np.int64)

    def confirm(self, left: FeaturizedText, right: FeaturizedText) -> bool:
        """Verify that a candidate pair is within the allowed edit distance."""
        return self.within(left.text, right.text)

    def within(self, left_text: str, right_text: str) -> bool:
        """Check whether two texts are within the allowed edit distance, using the diagonal method (Ukkonen, 1985)."""
        if left_text == right_text:
            return True
        max_distance = self.allowed(min(len(left_text), len(right_text)))
        target_diagonal = len(right_text) - len(left_text)
        left = code_points(left_text)
        right = code_points(right_text)
        if (
            abs(target_diagonal) > max_distance
            or np.abs(_count_bigrams(left) - _count_bigrams(right)).sum()
            > 4 * max_distance
        ):
            return False

        left = np.append(left, _SENTINEL_CODE_POINT)
        right = np.append(right, _SENTINEL_CODE_POINT + 1)
        furthest_rows = np.zeros(1, np.int64)
        for edits in range(max_distance + 1):
            diagonals = np.arange(-edits, edits + 1)
            furthest_rows = np.minimum(
                furthest_rows, np.minimum(len(left_text), len(right_text) - diagonals)
            )
            _extend_diagonals(left, right, furthest_rows, diagonals)
            if abs(target_diagonal) <= edits and furthest_rows[
                edits + target_diagonal
            ] == len(left_text):
                return True
            padded = np.concatenate([[-2, -2], furthest_rows, [-2, -2]])
            furthest_rows = np.maximum(
                padded[:-2], np.maximum(padded[1:-1], padded[2:]) + 1
            )
        return False


@dataclass(frozen=True)
class EditEmbedding:
    """A seeded embedding with ``n_walks`` random walks, each with ``n_bands`` bands of ``band_width`` samples."""

    n_walks: int = 8
    n_bands: int = 6
    band_width: int = 16
    seed: int = DEFAULT_SEED

    @cached_property
    def _waits(self) -> np.ndarray:
        """The number of steps from each position in a circular random bit table to the next set bit, inclusive.

        Each character reads the table at its own offset, and each walk starts at a different position.
        """
        positions = np.arange(_RANDOM_TABLE_SIZE)
        set_positions = np.flatnonzero(
            np.tile(random_uint64(self.seed, _RANDOM_TABLE_SIZE) & 1, 2)
        )
        return (
            set_positions[np.searchsorted(set_positions, positions)] - positions + 1
        ).astype(np.uint8)

    def _stays(self, table_offsets: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the number of steps each walk (columns) spends on each character (rows), vectorized across texts."""
        step_counts = np.empty((len(table_offsets), self.n_walks), np.uint8)
        longest_first = np.argsort(-np.diff(offsets))
        starts = offsets[longest_first]
        lengths = np.diff(offsets)[longest_first].tolist()
        initial_cursors = np.arange(self.n_walks) * (_RANDOM_TABLE_SIZE // self.n_walks)
        cursors = np.tile(initial_cursors.astype(np.uint16), len(lengths))
        n_processed = 0
        row_view = step_counts.view(f"V{self.n_walks}").ravel()
        for n_active in range(len(lengths), _SMALL_BATCH_THRESHOLD, -1):
            cursors = cursors[: n_active * self.n_walks]
            starts = starts[:n_active]
            for position in range(n_processed, lengths[n_active - 1]):
                char_indices = starts + position
                increments = self._waits.take(
                    cursors + table_offsets.take(char_indices).repeat(self.n_walks)
                )
                cursors += increments
                row_view[char_indices] = increments.view(row_view.dtype)
            n_processed = lengths[n_active - 1]

        for text_index in range(min(_SMALL_BATCH_THRESHOLD, len(lengths))):
            remaining = slice(
                starts[text_index] + n_processed,
                starts[text_index] + lengths[text_index],
            )
            self._walk_alone(
                table_offsets[remaining],
                cursors.reshape(-1, self.n_walks)[text_index].tolist(),
                step_counts[remaining],
            )
        return step_counts

    def _walk_alone(
        self, table_offsets: np.ndarray, cursors: list[int], step_counts: np.ndarray
    ) -> None:
        """Fill ``step_counts`` in place for the remainder of one text, resuming each walk from its table cursor."""
        increments = self._waits.tobytes() * 2
        for start in range(0, len(table_offsets), _RANDOM_TABLE_SIZE):
            chunk_offsets = table_offsets[start : start + _RANDOM_TABLE_SIZE].tolist()
            for walk, cursor in enumerate(cursors):
                positions = [cursor] + [
                    cursor := (cursor + increments[cursor + offset]) & 0xFFFF
                    for offset in chunk_offsets
                ]
                step_counts[start : start + _RANDOM_TABLE_SIZE, walk], cursors[walk] = (
                    np.diff(np.array(positions, np.uint16)),
                    cursor,
                )

    def _embed_slice(self, texts: pa.Array) -> Fingerprints:
        n_chars = pc.utf8_length(texts).to_numpy()
        characters = code_points("".join(texts.to_pylist()))
        offsets = lengths_to_offsets(n_chars)
        levels = _sampling_levels(n_chars)
        character_hashes = random_uint64(
            self.seed + 1, int(characters.max(initial=0)) + 1
        )
        step_counts = self._stays(
            character_hashes.astype(np.uint16)[characters], offsets
        )

        samples = np.full(
            (len(texts), self.n_walks, NUM_SAMPLES), _PADDING_VALUE, np.uint8
        )
        cumulative_steps = np.zeros(len(characters) + 1, np.uint32)
        for walk in range(self.n_walks):
            cumulative_steps[1:] = step_counts[:, walk]
            np.cumsum(cumulative_steps, out=cumulative_steps)
            steps = cumulative_steps[offsets[:-1], None] + (
                np.arange(NUM_SAMPLES) << levels[:, None]
            ).astype(np.uint32)
            positions = np.searchsorted(cumulative_steps, steps, "right") - 1
            in_bounds = positions < offsets[1:, None]
            samples[:, walk][in_bounds] = (
                mix64(character_hashes[characters[positions[in_bounds]]] + walk) % 15
                + 1
            )
        return Fingerprints(levels, samples)

    def embed(self, texts: pa.Array) -> Fingerprints:
        """Compute a fingerprint over each full text. Duplicate texts are embedded only once."""
        encoded = texts.dictionary_encode()
        batches = [
            self._embed_slice(batch)
            for batch in iter_slices(encoded.dictionary, _WALK_BATCH_BYTES)
        ]
        levels = np.concatenate([batch.levels for batch in batches])
        samples = np.concatenate([batch.samples for batch in batches])
        return Fingerprints(levels, samples)[encoded.indices.to_numpy()]

    def band_keys(self, fingerprints: Fingerprints, levels: np.ndarray) -> np.ndarray:
        """Return one hash per band for each text. A band takes one sample from each segment of its walk."""
        shape = (self.n_walks, self.n_bands, self.band_width)
        segment_length = NUM_SAMPLES // self.band_width
        random_values = random_uint64(self.seed + 2, math.prod(shape)).reshape(shape)
        steps = (random_values % segment_length).astype(np.int64) + np.arange(
            self.band_width
        ) * segment_length
        band_samples = fingerprints.at(levels)[
            :, np.arange(self.n_walks)[:, None, None], steps
        ]
        keys = random_values[:, :, 0] + levels.astype(np.uint64)[:, None, None]
        for column in range(self.band_width):
            keys = mix64(keys) + band_samples[..., column]
        return keys.reshape(len(levels), -1).view(np.int64)


DEFAULT_EMBEDDING = EditEmbedding()
DEFAULT_DISTANCE = EditDistance()


def fingerprint_texts(
    docs: DataFrame, embedding: EditEmbedding = DEFAULT_EMBEDDING
) -> DataFrame:
    """Add a fixed-length hex ``fingerprint`` of each full text. Null text is treated as an empty string."""
    fingerprint_udf = sliced_udf(
        lambda texts: to_struct_array(fingerprint=embedding.embed(texts).to_strings()),
        "fingerprint string",
    )
    return with_struct_fields(docs, fingerprint_udf(as_text("text")))


def compare_fingerprints(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add ``likeness``, the similarity (0 to 1) of two stored fingerprint columns, or null if either is null."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        both_valid = pc.and_(left.is_valid(), right.is_valid()).to_numpy(False)
        scores = np.zeros(len(left))
        if both_valid.any():
            left, right = (
                Fingerprints.from_strings(column.filter(both_valid))
                for column in (left, right)
            )
            scores[both_valid] = left.likeness(right)
        return to_struct_array(likeness=pa.array(scores, mask=~both_valid))

    return with_struct_fields(
        pairs, F.arrow_udf(compute_similarity, "likeness double")(left_col, right_col)
    )


def compare_texts(
    rows: DataFrame,
    *other_cols: str,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
    distance: EditDistance = DEFAULT_DISTANCE,
) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and a ``comparisons`` struct comparing it with each of ``other_cols``.

    The struct has one field per column, holding its ``fingerprint``, its similarity to ``text`` as ``likeness``,
    and ``is_near_copy``, an exact check of whether the two are within ``distance``. Nulls are treated as empty
    strings.
    """

    def compare_batch(*columns: pa.Array) -> pa.Array:
        all_fingerprints = embedding.embed(
            pa.concat_arrays([column.cast(pa.large_string()) for column in columns])
        )
        base_fingerprints, *other_fingerprints = (
            all_fingerprints[indices]
            for indices in np.arange(len(all_fingerprints.levels)).reshape(
                len(columns), -1
            )
        )
        base_lengths, *other_lengths = (
            pc.utf8_length(column).to_numpy().astype(np.int64) for column in columns
        )
        comparisons = {}
        for name, texts, fingerprints, lengths in zip(
            other_cols, columns[1:], other_fingerprints, other_lengths, strict=True
        ):
            is_near_duplicate = np.abs(base_lengths - lengths) <= distance.allowed(
                np.minimum(base_lengths, lengths)
            )
            for row in np.flatnonzero(is_near_duplicate):
                is_near_duplicate[row] = distance.within(
                    columns[0][row].as_py(), texts[row].as_py()
                )
            similarity = base_fingerprints.likeness(fingerprints)
            comparisons[name] = to_struct_array(
                fingerprint=fingerprints.to_strings(),
                likeness=similarity,
                is_near_copy=is_near_duplicate,
            )
        return to_struct_array(
            fingerprint=base_fingerprints.to_strings(),
            comparisons=to_struct_array(**comparisons),
        )

    comparison_schema = (
        "struct<fingerprint: string, likeness: double, is_near_copy: boolean>"
    )
    fields = ", ".join(f"`{name}`: {comparison_schema}" for name in other_cols)
    compare_udf = F.arrow_udf(
        compare_batch, f"fingerprint string, comparisons struct<{fields}>"
    )
    return with_struct_fields(rows, compare_udf(*map(as_text, ("text", *other_cols))))


def group_by_edit_distance(
    docs: DataFrame,
    distance: EditDistance = DEFAULT_DISTANCE,
    embedding: EditEmbedding = DEFAULT_EMBEDDING,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicates by edit distance, returning only ``doc_id``, ``component_id`` and ``kept`` per row.

    ``component_id`` is the smallest ID in the row's connected component. Every match is verified, and the false
    negative rate is below 1 in 10,000 at any text length, provided ``max_percent`` is at most 24. Empty and null
    texts never match, and null IDs sort last.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        fingerprints = embedding.embed(texts)
        n_chars = pc.utf8_length(texts).to_numpy().astype(np.int64)
        # A slightly longer duplicate may use the next sampling level, so texts near the boundary get bands at both.
        max_lengths = n_chars + distance.allowed(n_chars)
        level_keys, next_level_keys = (
            embedding.band_keys(fingerprints, _sampling_levels(n))
            for n in (n_chars, max_lengths)
        )
        ngram_keys = (
            distance.gram_bands(text, embedding.seed) for text in texts.to_pylist()
        )
        digests = [
            xxhash.xxh3_128_digest(text.encode()) if text else None
            for text in texts.to_pylist()
        ]
        keys = pa.array(
            map(np.union1d, np.hstack([level_keys, next_level_keys]), ngram_keys),
            pa.list_(pa.int64()),
        )
        return to_struct_array(
            size=n_chars, digest=pa.array(digests, pa.binary()), signature=keys
        )

    def explode_bands(nodes: DataFrame) -> DataFrame:
        rank = uniform_hash(embedding.seed, "digest").alias("rank")
        return nodes.select(
            F.explode("signature").alias("bucket"), "node", "size", rank
        )

    sketch_col = sliced_udf(
        compute_sketches, "size bigint, digest binary, signature array<bigint>"
    )(as_text("text"))
    return group_near_duplicates(
        docs, sketch_col, explode_bands, distance, block_weight
    ).select("identity.doc_id", *group_columns())
