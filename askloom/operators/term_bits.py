"""Bit-packed 4-bit counters (SWAR), where a single 64-bit addition updates 16 counters."""

import numpy as np

FIELDS_PER_WORD = 16
# A field has reached ``GOAL`` once its high bit is set. Each row after the first adds at most ``MAX_STEP`` to it.
GOAL, MAX_STEP = 8, 2
_FIELD_HIGH_BITS = np.uint64(0x8888_8888_8888_8888)


def pack_flags(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into zero-padded 64-bit words."""
    packed = np.packbits(flags, axis=1, bitorder="little")
    if n_pad_bytes := -packed.shape[1] % 8:
        packed = np.hstack([packed, np.zeros((len(packed), n_pad_bytes), np.uint8)])
    return packed.view("<u8")


def pack_fields(values: np.ndarray) -> np.ndarray:
    """Pack each row of 4-bit values (0-15) into 64-bit words. Row length must be a multiple of ``FIELDS_PER_WORD``."""
    byte_pairs = np.ascontiguousarray(values, np.int8).view("<u2")
    return (byte_pairs | byte_pairs >> 4).astype(np.uint8).view("<u8")


def reach_goal(
    fields: np.ndarray, first: np.ndarray, steps: list[np.ndarray], highest: int
) -> np.ndarray:
    """Sum rows of packed fields and return a bitmask with the high bit set for each field that reaches ``GOAL``.

    Sums are initialized from the rows indexed by ``first``, whose fields are at most ``highest``. Each array in
    ``steps`` holds one row index to add to each of the leading sums, and must be no longer than the previous array.
    """
    sums, snapshots = fields.take(first, 0), []
    for row_indices in steps:
        active_sums = sums[: len(row_indices)]
        # Save and clear the high bits before a field can overflow and lose its high bit.
        if highest + MAX_STEP >= 2 * GOAL:
            snapshots.append(active_sums.copy())
            active_sums &= ~_FIELD_HIGH_BITS
            highest = GOAL - 1
        active_sums += fields.take(row_indices, 0)
        highest += MAX_STEP
    for snapshot in snapshots:
        sums[: len(snapshot)] |= snapshot
    sums &= _FIELD_HIGH_BITS
    return sums


def find_set_bits(words: np.ndarray) -> np.ndarray:
    """Return the flat indices of the set bits. Optimized for sparse input."""
    word_indices = (words.ravel() != 0).nonzero()[0]
    word_bytes = words.take(word_indices).view(np.uint8)
    byte_indices = (word_bytes != 0).nonzero()[0]
    bit_indices = (
        np.unpackbits(word_bytes.take(byte_indices), bitorder="little")
        .view(bool)
        .nonzero()[0]
    )
    return (word_indices.take(byte_indices >> 3) << 6 | (byte_indices & 7) << 3).take(
        bit_indices >> 3
    ) | bit_indices & 7
