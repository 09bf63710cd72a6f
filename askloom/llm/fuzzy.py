"""Batch fuzzy lookup that intersects each word's Levenshtein automaton with a lexicon trie.

The automaton state is one bitmask per edit count. Bit ``i`` is set if the word's first ``i`` characters match
the current trie path within that many edits (Wu and Manber, 1992). A branch is pruned as soon as no bits are
set, so most of the lexicon is never visited.
"""

from collections.abc import Sequence

import numpy as np

MAX_WORD_LENGTH = 48
# Minimum word lengths at which one edit and two edits are allowed, respectively.
_EDIT_LENGTH_THRESHOLDS = (4, 7)
MAX_EDITS = len(_EDIT_LENGTH_THRESHOLDS)
_STATE_BATCH_SIZE = 500_000


def allowed_edits(length: np.ndarray | int) -> np.ndarray:
    """Return the maximum edit distance allowed between a word of the given length and a term."""
    return np.searchsorted(_EDIT_LENGTH_THRESHOLDS, length, "right")


class LexiconTrie:
    """A trie with nodes numbered in breadth-first order, so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        prefixes = {term[:end] for term in terms for end in range(len(term) + 1)} | {""}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        prefix_to_node, term_to_index = (
            {text: i for i, text in enumerate(texts)} for texts in (prefixes, terms)
        )
        parents = np.array(
            [prefix_to_node[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self.first_child = np.searchsorted(parents, np.arange(len(prefixes) + 1)) + 1
        self.term = np.array([term_to_index.get(prefix, -1) for prefix in prefixes])
        self.alphabet, self.letter = np.unique(
            [ord(prefix[-1:] or "\0") for prefix in prefixes], return_inverse=True
        )
        self.widest_level = np.bincount([len(prefix) for prefix in prefixes]).max()
        self.longest_term = len(prefixes[-1])

    def _letter_masks(self, words: np.ndarray, length: int) -> np.ndarray:
        """Build a bitmask per word and alphabet letter, with bit ``i + 1`` set if the letter occurs at index ``i``."""
        characters = (
            words.astype(f"U{length}").view(np.uint32).reshape(len(words), length)
        )
        letters = np.searchsorted(self.alphabet, characters, "right") - 1
        letters[self.alphabet[letters] != characters] = 0
        masks = np.zeros((len(words), len(self.alphabet)), np.int64)
        rows = np.arange(len(words))
        for position in range(length):
            masks[rows, letters[:, position]] |= 2 << position
        return masks

    def _intersect(self, words: np.ndarray, length: int) -> np.ndarray:
        """Return the minimum ``edits << 32 | term`` for each equal-length word, or the int64 maximum if unmatched."""
        masks = self._letter_masks(words, length)
        full_mask = (2 << length) - 1
        best_matches = np.full(len(words), np.iinfo(np.int64).max)
        word_ids = np.arange(len(words))
        nodes = np.zeros(len(words), np.int64)
        state = [
            np.full(len(words), (2 << edits) - 1)
            for edits in range(allowed_edits(length) + 1)
        ]
        while len(word_ids):
            n_children = self.first_child[nodes + 1] - self.first_child[nodes]
            parent_indices = np.repeat(np.arange(len(word_ids)), n_children)
            nodes = (self.first_child[nodes + 1] - np.cumsum(n_children))[
                parent_indices
            ] + np.arange(len(parent_indices))
            word_ids = word_ids[parent_indices]
            prev_state = [bits[parent_indices] for bits in state]
            match_masks = masks[word_ids, self.letter[nodes]]
            state = [prev_state[0] << 1 & match_masks]
            for same_edits, fewer_edits in zip(
                prev_state[1:], prev_state, strict=False
            ):
                state.append(
                    (
                        same_edits << 1 & match_masks
                        | fewer_edits
                        | (fewer_edits | state[-1]) << 1
                    )
                    & full_mask
                )

            active = np.flatnonzero(state[-1])
            word_ids, nodes, state = (
                word_ids[active],
                nodes[active],
                [bits[active] for bits in state],
            )
            accepted = np.flatnonzero(
                (state[-1] >> length > 0) & (self.term[nodes] >= 0)
            )
            edits = len(state) - sum(bits[accepted] >> length for bits in state)
            np.minimum.at(
                best_matches,
                word_ids[accepted],
                edits << 32 | self.term[nodes[accepted]],
            )
        return best_matches

    def closest(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and edit distance of the closest term within each word's allowed edits.

        Ties are broken by the lowest term index. Unmatched words get index -1 and distance 0.
        """
        term_indices = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        batch_size = max(
            _STATE_BATCH_SIZE // max(self.widest_level, len(self.alphabet)), 1
        )
        for length in range(1, min(self.longest_term + MAX_EDITS, MAX_WORD_LENGTH) + 1):
            same_length_rows = np.flatnonzero(lengths == length)
            for start in range(0, len(same_length_rows), batch_size):
                rows = same_length_rows[start : start + batch_size]
                best_matches = self._intersect(words[rows], length)
                has_match = best_matches >> 32 <= MAX_EDITS
                edits[rows[has_match]], term_indices[rows[has_match]] = np.divmod(
                    best_matches[has_match], 2**32
                )
        return term_indices, edits
