"""Near-duplicate detection using MinHash LSH with tensored banding.

A document's minhashes are split into a few dozen *half keys*, and every pair of half keys is the key of one hash
table (Andoni and Indyk, 2006). So ``m`` half keys give ``m (m - 1) / 2`` tables, using roughly the square root of
the number of minhashes that as many independent tables would need. Candidates are verified on their full shingle sets.
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askloom.functions.hashing import DEFAULT_SEED, uniform_hash
from askloom.llm.buffers import (
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
    random_uint64,
    to_struct_array,
    rolling_hashes,
)
from askloom.llm.frames import as_text, sliced_udf
from askloom.llm.linking import (
    BLOCK_WEIGHT,
    group_columns,
    group_near_duplicates,
    deduplicate_by_group,
)
from askloom.llm.matching import FeaturizedText
from askloom.session import materialize


@dataclass(frozen=True)
class ShingleSimilarity:
    """Texts are near duplicates when their sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Texts are split into words on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words produces a single shingle of all its words. Shingles are stored as 64-bit hashes.
    """

    percent: int = 80
    width: int = 5

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.width > 0):
            raise ValueError(
                "The similarity must lie between 1 and 100 percent, and a shingle needs a word."
            )

    def features(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order."""
        word_lists = pc.ascii_split_whitespace(
            pc.ascii_lower(pc.ascii_trim_whitespace(texts))
        )
        words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(False)), np.uint64
        )
        hashes = distinct_hashes[words.indices.to_numpy()]
        shingles = rolling_hashes(hashes, self.width)
        empty_hash = xxhash.xxh3_64_intdigest(b"")

        def build_shingle_set(start: int, end: int) -> np.ndarray:
            if end - start < self.width or hashes[start] == empty_hash:
                return rolling_hashes(
                    hashes[start:end][hashes[start:end] != empty_hash],
                    max(end - start, 1),
                )
            sorted_shingles = np.sort(shingles[start : end - self.width + 1])
            return sorted_shingles[
                np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
            ]

        return [
            build_shingle_set(start, end)
            for start, end in pairwise(word_lists.offsets.to_pylist())
        ]

    def slack(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that the threshold allows."""
        return (size + other_sizes) * (100 - self.percent) // (100 + self.percent)

    def confirm(self, left: FeaturizedText, right: FeaturizedText) -> bool:
        """Return whether the Jaccard similarity of the full shingle sets meets the threshold."""
        n_shared = len(
            np.intersect1d(left.features, right.features, assume_unique=True)
        )
        return 100 * n_shared >= self.percent * (
            len(left.features) + len(right.features) - n_shared
        )


@dataclass(frozen=True)
class TensoredBanding:
    """LSH banding with enough half keys to keep the false negative rate at the threshold within ``miss_rate``."""

    similarity: ShingleSimilarity = ShingleSimilarity()
    miss_rate: float = 1e-6
    minhashes_per_half: int = 4
    seed: int = DEFAULT_SEED

    @property
    def n_halves(self) -> int:
        """The number of half keys needed to meet ``miss_rate``. A pair is missed when fewer than two match."""
        p_match = (self.similarity.percent / 100) ** self.minhashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 - p_match + m * p_match) <= self.miss_rate
        )

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the size, 128-bit digest and half-key signature of each text's shingle set."""
        shingle_sets = self.similarity.features(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = (
            random_uint64(self.seed, self.n_halves * self.minhashes_per_half) | 1
        )
        half_keys = np.zeros((len(shingle_sets), self.n_halves), np.uint64)
        permuted = np.empty_like(shingles)
        for hash_idx, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), starts
            )
            half_idx = hash_idx // self.minhashes_per_half
            half_keys[sizes > 0, half_idx] = mix64(
                half_keys[sizes > 0, half_idx] + minhashes
            )
        digests = pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.binary(),
        )
        return to_struct_array(
            size=sizes,
            digest=digests,
            signature=matrix_to_list_array(half_keys.view(np.int64)),
        )


def _lsh_bucket_keys(nodes: DataFrame) -> DataFrame:
    """Return each node's LSH buckets: one for every pair of the half keys it shares with any other node.

    Most documents share fewer than two half keys and are never bucketed. Those that share many are
    representative of their group, so they are preferred as pivots.
    """
    by_half_key = nodes.select("node", F.explode("signature").alias("half")).groupBy(
        "half"
    )
    unshared = by_half_key.agg(
        F.min("node").alias("node"), F.count("*").alias("n_nodes")
    ).filter(F.col("n_nodes") == 1)
    unshared_by_node = unshared.groupBy("node").agg(F.collect_list("half").alias("own"))
    shared_keys = F.array_sort(
        F.array_except("signature", F.coalesce("own", F.array()))
    )
    rank = uniform_hash(DEFAULT_SEED, "digest") - F.size("shared")
    candidates = (
        nodes.join(unshared_by_node, "node", "left")
        .withColumn("shared", shared_keys)
        .filter(F.size("shared") >= 2)
    )
    return (
        materialize(candidates.select("node", "size", rank.alias("rank"), "shared"))
        .select("*", F.posexplode("shared").alias("place", "first"))
        .withColumn("second", F.explode(F.slice("shared", 1, F.col("place"))))
        .select(F.xxhash64("first", "second").alias("bucket"), "node", "size", "rank")
    )


def _group_by_minhash(
    docs: DataFrame, banding: TensoredBanding, block_weight: int
) -> DataFrame:
    sketch = sliced_udf(
        banding.sketch, "size bigint, digest binary, signature array<bigint>"
    )(as_text("text"))
    return group_near_duplicates(
        docs, sketch, _lsh_bucket_keys, banding.similarity, block_weight
    )


DEFAULT_BANDING = TensoredBanding()


def near_duplicate_groups(
    docs: DataFrame,
    banding: TensoredBanding = DEFAULT_BANDING,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return only ``doc_id``, ``n_shingles``, ``component_id`` (the group's smallest id) and ``kept`` for each row.

    Matches are transitive. A null text or one without words matches nothing. Null ids sort last. Rows with
    duplicate ids are grouped independently by their text, and ``kept`` only indicates that ``doc_id`` equals
    ``component_id``. ``block_weight`` never changes the result.
    """
    grouped = _group_by_minhash(docs, banding, block_weight)
    return grouped.select(
        "identity.doc_id", F.col("size").alias("n_shingles"), *group_columns()
    )


def drop_near_duplicates(
    docs: DataFrame, banding: TensoredBanding = DEFAULT_BANDING
) -> DataFrame:
    """Keep exactly one unchanged row from each ``near_duplicate_groups`` group, choosing one with the smallest id."""
    return deduplicate_by_group(docs, _group_by_minhash(docs, banding, BLOCK_WEIGHT))
