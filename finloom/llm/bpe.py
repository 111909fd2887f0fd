"""Linear-time byte-pair encoding using dynamic programming over prefixes.

A token sequence is the encoding of its text if and only if every adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). Each prefix of a word therefore has exactly one valid last token:
the token ending there that is compatible with the last token of the preceding prefix.
"""

import json
import math
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer

from finloom.llm.columns import text_bytes
from finloom.llm.ragged import Ragged
from finloom.llm.tasks import derive_columns, cache_per_worker
from finloom.llm.tokenizing import ID_TYPE, PieceEncoder, word_splitter

# Byte-level vocabularies map these bytes to themselves, and all others to characters starting at U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF_CHARACTER = {chr(code): code for code in PRINTABLE_BYTES} | {
    chr(0x100 + i): code
    for i, code in enumerate(code for code in range(256) if code not in PRINTABLE_BYTES)
}
# Code point offset added to a word's last character when the vocabulary uses an end-of-word suffix.
WORD_END_SHIFT = 0x1000
PAIR_CACHE_SIZE = 2**16


def read_tokenizer_json(path: str) -> str:
    """Read a byte-level BPE tokenizer's JSON, rejecting unsupported settings that affect the ids or decoded text."""
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for flag in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [f"added tokens with {flag}"] * any(
            token[flag] for token in config["added_tokens"]
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if len({left + right for left, right in _merges(model)}) < len(model["merges"]):
        unsupported.append("several merges for one token")
    if unsupported:
        raise ValueError(f"{path} uses what is not supported: {', '.join(unsupported)}")
    return tokenizer_json


def _merges(model: dict) -> Iterator[list[str]]:
    return (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )


class PrefixEncoder:
    """Encodes individual words using the merge rules of a BPE model."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._end_shift = WORD_END_SHIFT if suffix else 0
        self._size = max(vocab.values()) + 1
        # Each token's merge rank and source pair, and the rank of each mergeable pair.
        self._rank = [-1] * self._size
        self._parts: list[tuple[int, int] | None] = [None] * self._size
        self._pair_rank: dict[int, int] = {}

        symbols_by_id = {vocab[char]: char for char in BYTE_OF_CHARACTER}
        symbols_by_id |= {
            vocab[char + suffix]: self._spell(char) for char in BYTE_OF_CHARACTER
        }
        for rank, (first, second) in enumerate(_merges(model)):
            left = vocab[first]
            right = vocab[second]
            token = vocab[first + second]
            # This merge is unreachable if an earlier merge crosses the boundary between the two tokens.
            if (
                left in symbols_by_id
                and right in symbols_by_id
                and self.compatible(left, right)
            ):
                symbols_by_id[token] = symbols_by_id[left] + symbols_by_id[right]
                self._rank[token], self._parts[token] = rank, (left, right)
                self._pair_rank[left * self._size + right] = rank

        self._suffixes = ahocorasick.Automaton()
        for token, symbols in symbols_by_id.items():
            self._suffixes.add_word(symbols, (token, len(symbols)))
        self._suffixes.make_automaton()
        self._remembered = lru_cache(PAIR_CACHE_SIZE)(self.compatible)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether the concatenated text of two tokens encodes back to the same two tokens.

        Undoes their merges in reverse order, checking that no pair spanning the token boundary takes priority
        over the merge that consumed one of its tokens. Ties go to the leftmost merge.
        """
        rank = self._rank
        parts = self._parts
        rank_limit = math.inf
        while self._pair_rank.get(left * self._size + right, math.inf) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit, left = rank[left], parts[left][1]
            elif rank[right] >= 0:
                rank_limit = rank[right] + 1
                right = parts[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a word written in the byte-level alphabet."""
        last_tokens = []
        backpointers = []
        next_end = 0
        is_compatible = self._remembered
        for end, (token, length) in self._suffixes.iter(self._spell(word)):
            if end == next_end and (
                length > end or is_compatible(last_tokens[end - length], token)
            ):
                last_tokens.append(token)
                backpointers.append(end - length)
                next_end += 1
        ids, end = [], len(word) - 1
        while end >= 0:
            ids.append(last_tokens[end])
            end = backpointers[end]
        return ids[::-1]

    def _spell(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._end_shift)


class BytePairCodec:
    """Encodes and decodes batches of text, using the tokenizer's configured normalizer and pre-tokenizer."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._split = word_splitter(tokenizer)
        self._words = PrefixEncoder(model)
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.encode = PieceEncoder(tokenizer, self._encode_text, self._words.encode)

        # Without a decoder, the output is the raw vocabulary strings joined by spaces.
        self._spaced = config["decoder"] is None
        id_to_token = {
            token_id: token
            for token, token_id in (model["vocab"] | self._added).items()
        }
        token_bytes = [
            self._written(id_to_token[i]) if i in id_to_token else b""
            for i in range(max(id_to_token) + 2)
        ]
        self._token_bytes = pa.array(token_bytes, pa.large_binary())

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each row to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        tokens = Ragged.from_binary(
            self._token_bytes.take(np.minimum(ids.values, len(self._token_bytes) - 1))
        )
        texts = Ragged(tokens.values, tokens.offsets[ids.offsets])
        if self._spaced:
            return pc.binary_replace_slice(texts.to_binary(), 0, 1, b"").cast(
                pa.large_string()
            )
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts],
            pa.large_string(),
        )

    def _written(self, token: str) -> bytes:
        if self._spaced:
            return f" {token}".encode()
        return (
            bytes(map(BYTE_OF_CHARACTER.get, token))
            if BYTE_OF_CHARACTER.keys() >= set(token)
            else token.encode()
        )

    def _encode_text(self, text: str) -> list[int]:
        ids = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                ids.append(self._added[part])
            elif part:
                for word in self._split(part):
                    ids += self._words.encode(word)
        return ids


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize each text into ``n_tokens`` and ``ids`` (little-endian uint32) without a shuffle.

    Special tokens are not added, but any that appear in the text map to their ids. Null or empty text produces
    no ids. ``with_decoded`` adds a ``decoded`` column with the round-tripped text in the same pass.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, read_tokenizer_json(tokenizer_path), BytePairCodec
    )

    def encode(texts: Ragged) -> list:
        ids = get_codec().encode(texts)
        return [
            ids.lengths,
            ids.to_binary(),
            *([get_codec().decode(ids)] if with_decoded else []),
        ]

    return derive_columns(
        docs,
        text_bytes(),
        keep,
        "n_tokens bigint, ids binary" + ", decoded string" * with_decoded,
        encode,
    )


def decode_ids(
    encoded: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``decoded``. Null ids produce an empty string, and unknown ids are skipped."""
    get_codec = cache_per_worker(
        encoded.sparkSession, read_tokenizer_json(tokenizer_path), BytePairCodec
    )
    ids = coalesce("ids", lit(b""))
    return derive_columns(
        encoded,
        ids,
        keep,
        "decoded string",
        lambda batch: [get_codec().decode(batch.view(ID_TYPE))],
    )
