r"""Vectorized pre-tokenization for byte-level BPE, which splits a whole batch of texts into words at once.

Equivalent to matching ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

import re
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from askloom.llm.buffers import classify_bytes, expand_ranges

# A letter, a digit and a symbol. A character that forms a single word with none of them is whitespace.
_CLASS_EXAMPLES = "a1!"
_WHITESPACE_CLASS = len(_CLASS_EXAMPLES)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte.

    Unicode versions disagree on new letters, so this defers to ``tokenizers``, which defines the file format.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(character: str) -> int:
        matches = (
            class_id
            for class_id, example in enumerate(_CLASS_EXAMPLES)
            if len(pre_tokenize(example + character)) == 1
        )
        return next(matches, _WHITESPACE_CLASS)

    return classify_bytes(data, classify)


def _find_special_token_spans(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets) if special_tokens and pattern.search(data) else ()
    spans = [
        match.span()
        for start, end in text_spans
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2)


def find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, special_tokens: Sequence[bytes]
) -> np.ndarray:
    """Return the byte offsets of the words in concatenated UTF-8 texts. Each special token is a separate word."""
    special_spans = _find_special_token_spans(data, offsets, special_tokens)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True
    classes = _classify_characters(data)
    is_word_start = is_hard_boundary.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last character of a whitespace run that precedes a word. If it is a space, it prefixes that word.
    is_whitespace = classes == _WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_word_start[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_word_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + shift]]
            matches = matches[data[matches + shift] == byte]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_start[
        expand_ranges(
            special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
        )
    ] = False
    return np.flatnonzero(is_word_start)
