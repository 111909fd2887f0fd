"""Word tokenization and shingling for a slice of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from finloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

SPACE = ord(" ")


def build_translation_table(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases A-Z and maps the separators to spaces."""
    return bytes(SPACE if code in separators else code for code in range(256)).lower()


WHITE_SPACE_TABLE = build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of each text. ``codes`` are indices into the slice's ``vocabulary``."""

    codes: Ragged
    vocabulary: pa.Array

    def hashes(self) -> Ragged:
        """Return each text's words as 64-bit hashes, which are stable across slices."""
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )
        return self.codes.with_values(vocab_hashes[self.codes.values])


def split_raw_words(
    texts: Ragged, table: bytes = WHITE_SPACE_TABLE
) -> tuple[pa.Array, np.ndarray]:
    """Apply the translation ``table`` and split on spaces. Return the words and each text's offset into them."""
    normalized = texts.values.tobytes().translate(table)
    is_word_byte = np.frombuffer(normalized, np.uint8) != SPACE
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:])
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    return Ragged(
        word_bytes, lengths_to_offsets(ends - starts + 1)
    ).to_binary(), np.searchsorted(starts, texts.offsets)


def split_words(texts: Ragged, table: bytes = WHITE_SPACE_TABLE) -> Words:
    """Tokenize with ``split_raw_words`` and dictionary-encode the result."""
    words, offsets = split_raw_words(texts, table)
    encoded = words.dictionary_encode()
    return Words(Ragged(np.asarray(encoded.indices), offsets), encoded.dictionary)


def odd_multipliers(namespace: str, count: int) -> list[np.uint64]:
    """Return deterministic pseudorandom odd numbers. Multiplying by an odd number permutes the 64-bit integers."""
    return [
        np.uint64(xxhash.xxh3_64_intdigest(namespace.encode(), seed=index) | 1)
        for index in range(count)
    ]


def shingle_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Hash each window of ``width`` word hashes. A shorter row yields one shingle and an empty row yields none."""
    lengths = word_hashes.lengths
    pad_offsets = np.arange(len(word_hashes)) * (width - 1)
    padded = np.zeros(
        len(word_hashes.values) + (len(word_hashes) + 1) * (width - 1), np.uint64
    )
    padded[concat_ranges(word_hashes.offsets[:-1] + pad_offsets, lengths)] = (
        word_hashes.values
    )
    hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for offset, multiplier in enumerate(odd_multipliers("shingle", width)):
        hashes += padded[offset : offset + len(hashes)] * multiplier
    counts = np.maximum(lengths - (width - 1), np.minimum(lengths, 1))
    return Ragged(
        hashes[concat_ranges(word_hashes.offsets[:-1] + pad_offsets, counts)],
        lengths_to_offsets(counts),
    )
