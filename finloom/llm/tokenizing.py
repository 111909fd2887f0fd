"""Batch tokenization with caching, so each distinct word is encoded once per worker rather than once per occurrence."""

import operator
import os
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from finloom.llm.lexicon import Lexicon
from finloom.llm.ragged import Ragged, lengths_to_offsets
from finloom.llm.tasks import cache_per_worker

Encode = Callable[[str], Sequence[int]]

# Binary layout of the token ids passed between operators.
ID_TYPE = np.dtype("<u4")
CACHED_PIECES = 500_000
CACHED_PIECE_BYTES = 32
LATIN_LETTERS = "".join(
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x100)])
    if letter.isalpha()
)
PLAIN_WORD = f"^ ?[{LATIN_LETTERS}]+$"
# Covers every kind of boundary where ``split_pieces`` must or must not split, and every letter in ``PLAIN_WORD``.
PROBE_TEXT = f"It's one,  two...\n\nA\nB \n c  d  6 7.5, é ́x.'s (y)!! z-z é,\nÉ ×. ÷! {LATIN_LETTERS}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def split_pieces(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word boundaries, and return the pieces and each text's offset into them.

    Splits occur before a space or line feed not preceded by whitespace, between such a line feed and a
    letter, and between a letter and punctuation from ``!`` to ``/`` except the apostrophe.
    """
    data = texts.values
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    # In UTF-8, 0xC3 is the lead byte of the accented ``LATIN_LETTERS`` and of the multiplication and division signs.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_punctuation = (data > ord(" ")) & (data <= ord("/")) & (data != ord("'"))
    is_line_feed = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_line_feed[1:] | (data[1:] == ord(" "))) & (
        data[:-1] > ord(" ")
    )
    # In UTF-8, all other whitespace is two bytes starting with 0xC2 or three bytes starting with 0xE1 to 0xE3.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[1:-1] |= (is_boundary[:-2] & is_line_feed[:-1] & is_letter[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Ragged(data, boundaries).to_binary(), np.searchsorted(
        boundaries, texts.offsets
    )


def word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalizes and pre-tokenizes a text into the words passed to the tokenizer's model."""
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = (
        tokenizer.pre_tokenizer.pre_tokenize_str
        if tokenizer.pre_tokenizer
        else lambda text: [(text, None)]
    )
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _id_rows(rows: Iterable[Sequence[int]]) -> Ragged:
    ids, offsets = [], [0]
    for row in rows:
        ids += row
        offsets.append(len(ids))
    return Ragged(np.array(ids, ID_TYPE), np.array(offsets))


class PieceEncoder:
    """Batch encoder that reproduces the ids of ``encode_text`` piece by piece, using a bounded cache of pieces.

    Most pieces are plain words, which go straight to ``encode_word`` after each character is mapped to its
    pre-tokenized form. Falls back to encoding whole texts if either optimization changes the ids of ``PROBE_TEXT``.
    """

    def __init__(self, tokenizer: Tokenizer, encode_text: Encode, encode_word: Encode):
        self._encode_text = encode_text
        self._encode_word = encode_word
        self._known = Lexicon(CACHED_PIECES)
        self._known_ids = pa.array([], pa.large_binary())
        pre_tokenize = word_splitter(tokenizer)
        self._spelling = pa.array(
            ["".join(pre_tokenize(chr(code))) for code in range(0x100)],
            pa.large_string(),
        )
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([PROBE_TEXT, *added_tokens, PROBE_TEXT])
        pieces, _ = split_pieces(Ragged.from_binary(pa.array([probe])))
        self.piecewise = np.array_equal(
            self._encode_pieces(pieces).values, encode_text(probe)
        )

    def __call__(self, texts: Ragged) -> Ragged:
        if not self.piecewise:
            return _id_rows(
                self._encode_text(text.tobytes().decode()) for text in texts
            )
        pieces, offsets = split_pieces(texts)
        piece_indices = self._known.find(pieces)
        cache_misses = np.flatnonzero(piece_indices < 0)
        new_pieces = pieces.take(cache_misses).dictionary_encode()
        new_ids = self._encode_pieces(new_pieces.dictionary).to_binary()
        piece_indices[cache_misses] = len(self._known) + np.asarray(new_pieces.indices)
        ids = Ragged.from_binary(
            pa.concat_arrays([self._known_ids, new_ids]).take(piece_indices), ID_TYPE
        )
        self._remember(new_pieces.dictionary, new_ids)
        return Ragged(ids.values, ids.offsets[offsets])

    def _remember(self, pieces: pa.Array, ids: pa.Array) -> None:
        """Cache short pieces until the cache is full. Nothing is evicted, since pieces first seen later are rarer."""
        short_indices = np.flatnonzero(
            np.asarray(pc.binary_length(pieces)) <= CACHED_PIECE_BYTES
        )
        to_cache = short_indices[: CACHED_PIECES - len(self._known)]
        if len(to_cache):
            self._known.add(pieces.take(to_cache))
            self._known_ids = pa.concat_arrays([self._known_ids, ids.take(to_cache)])

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        texts = pieces.cast(pa.large_string())
        is_plain_word = pc.match_substring_regex(texts, PLAIN_WORD)
        texts = pc.replace_with_mask(
            texts, is_plain_word, self._spelled(texts.filter(is_plain_word))
        )
        encoders = np.where(
            is_plain_word.to_numpy(False), self._encode_word, self._encode_text
        )
        return _id_rows(map(operator.call, encoders, texts.to_numpy(False)))

    def _spelled(self, words: pa.Array) -> pa.Array:
        """Convert plain words to the normalized, pre-tokenized form that the tokenizer's model expects."""
        latin1_bytes = (
            Ragged.from_binary(words).values.tobytes().decode().encode("latin-1")
        )
        normalized = Ragged.from_binary(
            self._spelling.take(np.frombuffer(latin1_bytes, np.uint8))
        )
        offsets = lengths_to_offsets(np.asarray(pc.utf8_length(words)))
        return (
            Ragged(normalized.values, normalized.offsets[offsets])
            .to_binary()
            .cast(words.type)
        )


def library_encoder(
    definition: str, kind: type[PieceEncoder] = PieceEncoder
) -> PieceEncoder:
    """Build an encoder that delegates individual texts and words to the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenize = tokenizer.model.tokenize
    return kind(
        tokenizer,
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
        lambda word: [token.id for token in tokenize(word)],
    )


@dataclass(frozen=True)
class SharedTokenizer:
    """A ``tokenizers`` tokenizer broadcast for use in tasks. Only the driver needs access to its file."""

    size: int
    _encoder: Callable[[], PieceEncoder]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, kind: type[PieceEncoder] = PieceEncoder
    ) -> "SharedTokenizer":
        definition = Path(path).read_text(encoding="utf-8")
        vocab_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            vocab_size,
            cache_per_worker(spark, definition, partial(library_encoder, kind=kind)),
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode whole texts as token ids, without added special tokens, truncation or padding."""
        return self._encoder()(texts)
