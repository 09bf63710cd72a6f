"""Byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is a word's encoding if and only if every adjacent pair is *compatible*: encoding the
pair's bytes yields the same pair (Berglund and van der Merwe, 2023). Each distinct word in a batch is
first tokenized by greedy longest match, then all pairs are verified at once. Only words with an
incompatible pair fall back to standard iterative merging.
"""

import heapq
import json
import os
from collections.abc import Iterator
from pathlib import Path
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.llm.buffers import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    to_struct_array,
)
from askloom.llm.frames import as_text, model_udf, with_struct_fields
from askloom.llm.pretokenizer import find_word_boundaries

ID_BYTES = 4
_NO_MERGE_RANK = np.iinfo(np.int32).max
# Words up to this many bytes use vectorized merging, one merge per word per iteration. Longer words use a heap.
_SHORT_WORD_THRESHOLD = 64


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(non_printable)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tok = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        model["type"] != "BPE",
        pre_tok.get("type") != "ByteLevel"
        or pre_tok["add_prefix_space"]
        or not pre_tok.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError("Only plain byte-level BPE is supported.")


class Tokenizer:
    """A byte-level BPE tokenizer. Words are passed as a contiguous byte buffer with offsets.

    Intermediate encodings are arrays that hold each token's id at its first byte and -1 at its other bytes.
    """

    def __init__(
        self,
        tokens: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        specials: dict[bytes, int],
    ):
        self.specials = list(specials)
        id_to_token = {
            token_id: token for token, token_id in (tokens | specials).items()
        }
        self.size = max(id_to_token) + 1
        self.spellings = pa.array(
            [id_to_token.get(i, b"") for i in range(self.size + 1)], pa.large_binary()
        )
        self.lengths = np.diff(flatten_bytes(self.spellings)[1])
        self.byte_ids = np.array(
            [tokens[bytes([byte])] for byte in range(256)], np.int32
        )

        merge_rules = np.array(
            [(tokens[a], tokens[b], tokens[a + b]) for a, b in merges], np.int32
        ).reshape(-1, 3)
        self.lefts, self.rights, self.results = merge_rules.T
        self.pairs = pd.Index(self.lefts.astype(np.int64) * self.size + self.rights)
        self.made_at = np.full(self.size, -1)
        self.made_at[self.results] = ranks = np.arange(len(merge_rules))
        max_input_ranks = np.maximum(
            self.made_at[self.lefts], self.made_at[self.rights]
        )
        if (self.made_at[self.results] != ranks).any() or (
            max_input_ranks >= ranks
        ).any():
            raise ValueError(
                "Each token must be made by one merge, of tokens that were made before it."
            )

        # A token whose bytes do not merge back into it never appears in an encoding, so exclude it from the trie.
        data, offsets = flatten_bytes(pa.array(list(tokens), pa.large_binary()))
        first_ids = self._merge(data, offsets)[offsets[:-1]]
        reachable = {
            token: id_
            for token, id_ in zip(tokens, first_ids.tolist(), strict=True)
            if id_ == tokens[token]
        }
        self._build_trie(reachable | specials)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> Self:
        """Load a Hugging Face ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        )
        _check_supported(config)
        specials = {token["content"]: token["id"] for token in config["added_tokens"]}
        vocabulary = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        token_to_bytes = {
            token: bytes(map(char_to_byte.get, token))
            for token in vocabulary
            if token not in specials
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            {
                token_bytes: vocabulary[token]
                for token, token_bytes in token_to_bytes.items()
            },
            [(token_to_bytes[left], token_to_bytes[right]) for left, right in merges],
            {token.encode(): token_id for token, token_id in specials.items()},
        )

    def _build_trie(self, tokens: dict[bytes, int]) -> None:
        """Build the token trie. Edge ``n`` packs the parent and byte of node ``n``; single-byte nodes come first."""
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(2, len(token) + 1)}
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                [*(bytes([byte]) for byte in range(256)), *prefixes]
            )
        }
        self.edges = pd.Index(
            [nodes.get(prefix[:-1], -1) * 256 + prefix[-1] for prefix in nodes]
        )
        self.node_ids = np.array([tokens.get(prefix, -1) for prefix in nodes], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.pairs.get_indexer(
            left.astype(np.int64) * self.size + right
        ).astype(np.int32)
        ranks[ranks < 0] = _NO_MERGE_RANK
        return ranks

    def speculate(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize each word from left to right by greedy longest match."""
        encoding = np.full(len(data), -1, np.int32)
        is_continuation = np.ones(len(data) + 1, bool)
        is_continuation[offsets] = False
        longest_match_ids = self.byte_ids[data]
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        depth = 1
        while len(starts):
            in_word = is_continuation[starts + depth]
            starts = starts[in_word]
            nodes = self.edges.get_indexer(nodes[in_word] * 256 + data[starts + depth])
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            ids = self.node_ids[nodes]
            longest_match_ids[starts[ids >= 0]] = ids[ids >= 0]

        starts = offsets[:-1]
        while len(starts):
            encoding[starts] = ids = longest_match_ids[starts]
            starts = starts + self.lengths[ids]
            starts = starts[is_continuation[starts]]
        return encoding

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each token pair, that no merge would cross the boundary between the two tokens.

        The tokens' merges are undone in reverse order. At each step, the two subtokens at the boundary must
        not merge before the merge that was just undone. Ties in rank go to the leftmost merge.
        """
        is_compatible = np.ones(len(left), bool)
        pending, rank_limit = np.arange(len(left)), np.full(len(left), _NO_MERGE_RANK)
        while len(pending):
            crosses_boundary = self._ranks(left, right) < rank_limit
            is_compatible[pending[crosses_boundary]] = False
            l_rank, r_rank = self.made_at[left], self.made_at[right]
            active = ~crosses_boundary & ((l_rank >= 0) | (r_rank >= 0))
            pending, left, right, l_rank, r_rank = (
                a[active] for a in (pending, left, right, l_rank, r_rank)
            )
            undo_left = l_rank > r_rank
            rank_limit = np.where(undo_left, l_rank, r_rank + 1)
            left = np.where(undo_left, self.rights[l_rank], left)
            right = np.where(undo_left, right, self.lefts[r_rank])
        return is_compatible

    def _merge_side_by_side(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Let every word take its earliest merge, again and again. Yields places and ids as words are finished."""
        positions = np.arange(len(ids), dtype=np.int32)
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[lengths_to_offsets(lengths)[1:] - 1] = _NO_MERGE_RANK
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                ranks.astype(np.int64) << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_merges >> 32 != _NO_MERGE_RANK
            active = np.repeat(can_merge, lengths)
            yield positions[~active], ids[~active]

            idx = best_merges[can_merge] & 0xFFFFFFFF
            ids[idx], ranks[idx], active[idx + 1] = (
                self.results[ranks[idx]],
                _NO_MERGE_RANK,
                False,
            )
            idx_with_next = idx[idx + 2 < offsets[1:][can_merge]]
            idx_with_prev = idx[idx > offsets[:-1][can_merge]]
            ranks[idx_with_next] = self._ranks(
                ids[idx_with_next], ids[idx_with_next + 2]
            )
            ranks[idx_with_prev - 1] = self._ranks(
                ids[idx_with_prev - 1], ids[idx_with_prev]
            )
            ids = ids[active]
            positions = positions[active]
            ranks = ranks[active]
            lengths = lengths[can_merge] - 1

    def _merge_with_heap(
        self, ids: list[int], pair_to_rank: dict[int, int]
    ) -> list[int]:
        """Apply BPE merges to a single long word in ``O(n log n)`` time."""
        ids = [*ids, -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))

        def get_rank(pos: int) -> int | None:
            is_pair = ids[pos] >= 0 and ids[next_pos[pos]] >= 0
            return (
                pair_to_rank.get(ids[pos] * self.size + ids[next_pos[pos]])
                if is_pair
                else None
            )

        heap = sorted(
            (rank, pos)
            for pos in range(len(ids))
            if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self.results[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for affected_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(affected_pos)) is not None:
                        heapq.heappush(heap, (rank, affected_pos))
        return ids[:-1]

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode words with standard BPE: start from single bytes and repeatedly apply the lowest-rank merge."""
        encoding = np.full(len(data), -1, np.int32)
        lengths = np.diff(offsets)
        is_short = lengths <= _SHORT_WORD_THRESHOLD
        short_positions = expand_ranges(offsets[:-1][is_short], lengths[is_short])
        for positions, ids in self._merge_side_by_side(
            self.byte_ids[data[short_positions]], lengths[is_short]
        ):
            encoding[short_positions[positions]] = ids
        if not is_short.all():
            pair_to_rank = {pair: rank for rank, pair in enumerate(self.pairs)}
            for start, end in zip(
                offsets[:-1][~is_short], offsets[1:][~is_short], strict=True
            ):
                encoding[start:end] = self._merge_with_heap(
                    self.byte_ids[data[start:end]].tolist(), pair_to_rank
                )
        return encoding

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(words)
        lengths = np.diff(offsets)
        encoding = self.speculate(data, offsets)

        token_starts = np.flatnonzero(encoding >= 0)
        ids = encoding[token_starts]
        word_indices = np.repeat(np.arange(len(words)), lengths)[token_starts]
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        pair_codes, pairs = pd.factorize(
            ids[pair_starts].astype(np.int64) * self.size + ids[pair_starts + 1]
        )
        invalid = np.unique(
            word_indices[
                pair_starts[~self.compatible(*np.divmod(pairs, self.size))[pair_codes]]
            ]
        )

        encoding[expand_ranges(offsets[invalid], lengths[invalid])] = self._merge(
            *flatten_bytes(words.take(invalid))
        )
        return to_binary_array(
            encoding[encoding >= 0].astype("<u4"),
            ID_BYTES * lengths_to_offsets(encoding >= 0)[offsets],
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        data, offsets = flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets, self.specials)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def decode(self, encoded: pa.Array) -> pa.Array:
        """Decode packed token ids back to text. This is the inverse of ``encode``."""
        ids, offsets = flatten_bytes(encoded)
        if (offsets % ID_BYTES).any():
            raise ValueError(f"Token ids take {ID_BYTES} bytes each.")
        data, token_offsets = flatten_bytes(
            self.spellings.take(np.minimum(ids.view("<u4"), self.size))
        )
        texts = to_binary_array(data, token_offsets[offsets // ID_BYTES]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and then decode each text, returning a struct of ``ids`` and ``decoded``."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))


def _token_count() -> Column:
    return F.floor(F.length("ids") / ID_BYTES)


def encode_texts(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each full text, adding ``ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    Special tokens are not inserted, but any that appear in the text map to their own id. Null text yields no ids.
    """
    encode_udf = model_udf(df.sparkSession, tokenizer.encode, "binary")
    encoded_df = with_struct_fields(
        df, F.struct(encode_udf(as_text("text")).alias("ids"))
    )
    return encoded_df.withColumn("n_tokens", _token_count())


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, keeping special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    decode_udf = model_udf(df.sparkSession, tokenizer.decode, "string")
    return with_struct_fields(
        df, F.struct(decode_udf(F.coalesce("ids", F.lit(b""))).alias("decoded"))
    )


def encode_and_decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Combine ``encode_texts`` and ``decode_ids`` in one UDF, so each task needs one Python worker instead of two."""
    round_trip_udf = model_udf(
        df.sparkSession, tokenizer.round_trip, "ids binary, decoded string"
    )
    return with_struct_fields(df, round_trip_udf(as_text("text"))).withColumn(
        "n_tokens", _token_count()
    )
