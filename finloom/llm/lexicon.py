"""Vectorized word-to-id lookup in a hash table that is reused across slices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finloom.llm.ragged import Ragged
from finloom.llm.words import odd_multipliers

KEY_BYTES = 16
KEY_MASKS = (np.tri(KEY_BYTES + 1, KEY_BYTES, -1, np.uint8) * 0xFF).view(np.uint64)
MULTIPLIERS = odd_multipliers("lexicon", 2)
SLOTS_PER_WORD = 4
# Sized so that a block's keys fit in the CPU cache.
BLOCK_WORDS = 16_384


def _keys(words: Ragged) -> np.ndarray:
    """Pack each word's leading bytes and length into two uint64s. Lossless for words shorter than ``KEY_BYTES``."""
    padded = np.concatenate([words.values, np.zeros(KEY_BYTES, np.uint8)])
    lengths = np.minimum(words.lengths, KEY_BYTES)
    sliding_windows = np.ndarray(
        len(words.values) + 1, f"V{KEY_BYTES}", padded, strides=(1,)
    )
    keys = sliding_windows[words.offsets[:-1]].view(np.uint64).reshape(-1, 2)
    keys &= KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys


class Lexicon:
    """A hash table that maps up to ``capacity`` distinct byte strings to zero-based ids in insertion order.

    Arrow's ``index_in`` rehashes its entire value set on every call, so it is used only as a fallback for words
    that are too long for a key or collide on a slot. Lookups compare all bytes, so there are no false positives.
    """

    def __init__(self, capacity: int):
        self._size = 0
        self._slot_bits = (SLOTS_PER_WORD * capacity + 1).bit_length()
        self._numbers = np.full(2**self._slot_bits, -1, np.int32)
        # Empty slots point to the last key, a sentinel that matches no word.
        self._keys = np.full((capacity + 1, 2), np.iinfo(np.uint64).max, np.uint64)
        self._rest = pa.array([], pa.large_binary())
        self._rest_numbers = np.array([-1])

    def __len__(self) -> int:
        return self._size

    def add(self, words: pa.Array) -> None:
        """Assign the next ids to ``words``, which must be distinct and not already in the lexicon."""
        if not len(words):
            return
        word_bytes = Ragged.from_binary(words)
        keys = _keys(word_bytes)
        ids = self._size + np.arange(len(words))
        self._keys[:-1][ids] = keys
        slots = self._slots(keys)
        can_insert = (self._numbers[slots] < 0) & (word_bytes.lengths < KEY_BYTES)
        self._numbers[slots[can_insert]] = ids[can_insert]
        overflow_rows = np.flatnonzero(self._numbers[slots] != ids)
        self._rest = pa.concat_arrays(
            [word_bytes.to_binary().take(overflow_rows), self._rest]
        )
        self._rest_numbers = np.concatenate([ids[overflow_rows], self._rest_numbers])
        self._size += len(words)

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's id, or -1 if it is not in the lexicon."""
        word_bytes = Ragged.from_binary(words)
        ids = np.empty(len(words), np.intp)
        is_miss = np.empty(len(words), bool)
        for start in range(0, len(words), BLOCK_WORDS):
            block = slice(start, start + BLOCK_WORDS)
            keys = _keys(word_bytes.rows(block.start, block.stop))
            ids[block] = self._numbers.take(self._slots(keys))
            keys ^= self._keys.take(ids[block], axis=0)
            is_miss[block] = keys[:, 0] | keys[:, 1]
        miss_rows = np.flatnonzero(is_miss)
        overflow_indices = pc.index_in(
            word_bytes.to_binary().take(miss_rows), self._rest
        ).fill_null(-1)
        ids[miss_rows] = self._rest_numbers.take(np.asarray(overflow_indices))
        return ids

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * MULTIPLIERS[0] + keys[:, 1] * MULTIPLIERS[1]
        return (hashes >> (64 - self._slot_bits)).view(np.int64)
