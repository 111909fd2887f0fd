"""Vectorized BPE merges for all uncached words in a batch.

There are too many rare words to cache, and calling the ``tokenizers`` library for each costs as much as the rest of
tokenization. Instead, words of equal length apply their next merge together, then join the group one token shorter.
"""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from finloom.llm.ragged import Ragged, lengths_to_offsets
from finloom.llm.tokenizing import (
    ID_TYPE,
    LATIN_LETTERS,
    PLAIN_WORD,
    Encode,
    PieceEncoder,
    word_splitter,
)

# The cost is quadratic in word length, so longer words fall back to the library.
MAX_BULK_WORD_BYTES = 32
UNSUPPORTED_MERGE_OPTIONS = ["dropout", "continuing_subword_prefix", "ignore_merges"]


class Merges:
    """The merge table of a BPE model, for words written in ``alphabet``."""

    def __init__(self, model: dict, alphabet: str):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        # Token id of each character within a word (row 0) and at the end of a word (row 1).
        self._letters = np.zeros((2, ord(max(alphabet)) + 1), ID_TYPE)
        for char in alphabet:
            self._letters[:, ord(char)] = vocab[char], vocab[char + suffix]
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        tokens = (
            token for left, right in merges for token in (left, right, left + right)
        )
        left, right, self._merged = (
            np.fromiter(map(vocab.get, tokens), np.int64).reshape(-1, 3).T
        )
        self._size = max(vocab.values()) + 1
        self._pairs = pd.Index(left * self._size + right)

    @staticmethod
    def cover(model: dict, alphabet: str) -> bool:
        """Return whether the model is BPE with no unsupported options and has an id for all of ``alphabet``."""
        if model["type"] != "BPE" or any(map(model.get, UNSUPPORTED_MERGE_OPTIONS)):
            return False
        suffixes = ["", model["end_of_word_suffix"] or ""]
        return bool(alphabet) and all(
            char + suffix in model["vocab"] for char in alphabet for suffix in suffixes
        )

    def encode(self, words: pa.Array) -> Ragged:
        """Return the token ids of each word. The lowest-rank merge is applied first, and ties go to the leftmost."""
        code_points = np.frombuffer(
            Ragged.from_binary(words).values.tobytes().decode().encode("utf-32-le"),
            "<u4",
        )
        ids = Ragged(
            self._letters[0].take(code_points),
            lengths_to_offsets(np.asarray(pc.utf8_length(words))),
        )
        lengths = ids.lengths
        merged_lengths = np.zeros(len(ids), np.int64)
        last_char_idx = ids.offsets[1:][lengths > 0] - 1
        ids.values[last_char_idx] = self._letters[1].take(code_points[last_char_idx])

        max_length = lengths.max(initial=0)
        # Each column of ``tokens`` holds one of the ``active`` words, which are still being merged.
        active = np.empty(0, np.intp)
        tokens = np.empty((max_length, 0), ID_TYPE)
        for length in range(max_length, 0, -1):
            incoming = np.flatnonzero(lengths == length)
            positions = np.arange(length)[:, None]
            active = np.concatenate([active, incoming])
            tokens = np.hstack(
                [tokens, ids.values.take(ids.offsets[incoming] + positions)]
            )
            rank, merge_pos = self._due(tokens)
            done = np.flatnonzero(rank < 0)
            pending = np.flatnonzero(rank >= 0)
            ids.values[ids.offsets[active[done]] + positions] = tokens.take(
                done, axis=1
            )
            merged_lengths[active[done]] = length
            active = active[pending]
            tokens = np.where(positions[:-1] < merge_pos, tokens[:-1], tokens[1:]).take(
                pending, axis=1
            )
            tokens[merge_pos[pending], np.arange(len(pending))] = self._merged[
                rank[pending]
            ]
        return ids.take(np.arange(len(ids)), merged_lengths)

    def _due(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank of each column's next merge (-1 if there is none) and the position of its left token."""
        pair_keys = np.multiply(tokens[:-1], self._size, dtype=np.int64)
        pair_keys += tokens[1:]
        sort_keys = self._pairs.get_indexer(pair_keys.ravel()).reshape(pair_keys.shape)
        sort_keys *= len(tokens)
        sort_keys += np.arange(len(pair_keys))[:, None]
        # Unmergeable pairs have negative keys, which sort last when viewed as unsigned.
        min_keys = sort_keys.view(np.uintp).min(0, initial=np.iinfo(np.uintp).max)
        return np.divmod(min_keys.view(np.intp), len(tokens))


class BulkEncoder(PieceEncoder):
    """Encodes short plain words with vectorized merges when the model supports it. The ids are the same either way."""

    def __init__(self, tokenizer: Tokenizer, encode_text: Encode, encode_word: Encode):
        model = json.loads(tokenizer.to_str())["model"]
        split_words = word_splitter(tokenizer)
        alphabet = "".join(
            word for char in f" {LATIN_LETTERS}" for word in split_words(char)
        )
        self._merges = (
            Merges(model, alphabet) if Merges.cover(model, alphabet) else None
        )
        super().__init__(tokenizer, encode_text, encode_word)

    def _encode_pieces(self, pieces: pa.Array) -> Ragged:
        if self._merges is None:
            return super()._encode_pieces(pieces)
        texts = pieces.cast(pa.large_string())
        is_plain_word = pc.match_substring_regex(texts, PLAIN_WORD).to_numpy(False)
        use_bulk = is_plain_word & (
            np.asarray(pc.binary_length(texts)) <= MAX_BULK_WORD_BYTES
        )
        bulk_ids = self._merges.encode(self._spelled(texts.filter(use_bulk)))
        all_ids = pa.concat_arrays(
            [
                bulk_ids.to_binary(),
                super()._encode_pieces(pieces.filter(~use_bulk)).to_binary(),
            ]
        )
        input_order = (
            np.where(use_bulk, use_bulk.cumsum(), len(bulk_ids) + (~use_bulk).cumsum())
            - 1
        )
        return Ragged.from_binary(all_ids.take(input_order), ID_TYPE)
