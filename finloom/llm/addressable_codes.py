"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integers with random access.

Each value is split into bytes, least significant first. Level 0 stores the first byte of every value, level 1
the second byte of those that have one, and so on. A continuation bitmap marks the entries with more bytes. An
entry's rank (the set bits before it) is its index in the next level, which a rank directory gives in O(1).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from finloom.llm.ragged import lengths_to_offsets

CHUNK_BITS = 8
WORD_BITS = 64
WORDS_PER_BLOCK = 1024


class Level(NamedTuple):
    """One byte per value, the continuation bitmap, and a rank directory (per block, and per word within a block)."""

    chunks: np.ndarray
    continues: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, continues: np.ndarray) -> "Level":
        words = np.packbits(
            np.pad(continues, (0, -len(continues) % WORD_BITS)), bitorder="little"
        ).view("<u8")
        ranks = lengths_to_offsets(np.bitwise_count(words))[:-1]
        block_ranks = ranks[::WORDS_PER_BLOCK]
        word_ranks = ranks - block_ranks[np.arange(len(words)) // WORDS_PER_BLOCK]
        return cls(chunks, words, block_ranks.astype("<i8"), word_ranks.astype("<u2"))

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation bit and rank (number of preceding set bits) at each position."""
        word, bit = np.divmod(positions, WORD_BITS)
        bits = self.continues[word]
        mask = np.uint64(1) << bit.astype(np.uint64)
        rank = (
            self.block_ranks[word // WORDS_PER_BLOCK]
            + self.word_ranks[word]
            + np.bitwise_count(bits & (mask - 1))
        )
        return bits & mask != 0, rank


def encode(values: np.ndarray) -> list[Level]:
    """Encode unsigned 32-bit ``values`` into levels. The last level needs no bitmap."""
    levels = []
    while (continues := values >= 2**CHUNK_BITS).any():
        levels.append(Level.of(values.astype(np.uint8), continues))
        values = values.compress(continues) >> CHUNK_BITS
    return [*levels, Level.of(values.astype(np.uint8), np.zeros(0, bool))]


def access(levels: Sequence[Level], positions: np.ndarray) -> np.ndarray:
    """Decode only the values at ``positions``, at a cost of one step per encoded byte."""
    values = levels[0].chunks[positions].astype(np.uint32)
    if len(levels) > 1:
        continues, rank = levels[0].follow(positions)
        values[continues] |= access(levels[1:], rank[continues]) << CHUNK_BITS
    return values


def access_range(levels: Sequence[Level], start: int, count: int) -> np.ndarray:
    """Decode ``count`` values from ``start``. The range stays contiguous, so each level needs only one rank query."""
    level = levels[0]
    values = level.chunks[start : start + count].astype(np.uint32)
    if len(levels) > 1 and count:
        words = level.continues[
            start // WORD_BITS : (start + count - 1) // WORD_BITS + 1
        ]
        bits = np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
        multibyte_idx = np.flatnonzero(bits[start % WORD_BITS :][:count])
        _, (rank,) = level.follow(np.array([start]))
        values[multibyte_idx] |= (
            access_range(levels[1:], rank, len(multibyte_idx)) << CHUNK_BITS
        )
    return values
