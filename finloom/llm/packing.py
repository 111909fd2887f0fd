"""Pack tokenized documents into training sequences, keeping similar documents adjacent."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
)

from finloom.llm.columns import text_bytes
from finloom.llm.frames import running_offsets, stage
from finloom.llm.hilbert import document_keys
from finloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from finloom.llm.tasks import derive_columns, map_slices
from finloom.llm.tokenizing import ID_TYPE, SharedTokenizer

PIECES_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class SequenceLayout:
    """Splits ``total`` tokens into full-length sequences, followed by power-of-two sequences for the remainder."""

    total: int
    length: int

    def sequence_of(self, positions: np.ndarray) -> np.ndarray:
        n_full, tail_offsets = self._tail()
        return np.where(
            positions < tail_offsets[0],
            positions // self.length,
            n_full + tail_offsets.searchsorted(positions, "right") - 1,
        )

    def start_of(self, sequence_ids: np.ndarray) -> np.ndarray:
        n_full, tail_offsets = self._tail()
        return np.where(
            sequence_ids < n_full,
            sequence_ids * self.length,
            tail_offsets[np.maximum(sequence_ids - n_full, 0)],
        )

    def _tail(self) -> tuple[int, np.ndarray]:
        """Return the number of full sequences and the boundary offsets of the shorter trailing ones."""
        n_full, remainder = divmod(self.total, self.length)
        sizes = [
            1 << bit
            for bit in reversed(range(remainder.bit_length()))
            if remainder >> bit & 1
        ]
        return n_full, n_full * self.length + lengths_to_offsets(sizes)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int,
    end_id: int,
    dimensions: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Pack documents into sequences of at most ``length`` tokens, returning one row per document piece.

    Each document is tokenized once and terminated with ``end_id``. Documents are range-sorted by Hilbert
    curve key, and the resulting token stream is split every ``length`` tokens. The remainder goes into
    sequences with power-of-two lengths, so no padding is needed. Only keys and sizes are sorted; the token
    ids are shuffled once.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens``
    tokens, its ``sequence_id`` and ``offset`` in that sequence, and its ``ids`` as little-endian uint32.
    Null or empty text yields only ``end_id``. Key ties are broken by ``doc_id``, and duplicate rows are kept.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    compact_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id))

    def tokenize(texts: Ragged) -> list:
        ids = tokenizer.encode(texts)
        terminated_ids = ids.with_values(ids.values.astype(compact_dtype)).append(
            end_id
        )
        return [
            document_keys(ids, dimensions, seed),
            terminated_ids.lengths,
            terminated_ids.to_binary(),
        ]

    tokenized = derive_columns(
        docs,
        text_bytes(),
        ["doc_id"],
        "key bigint, doc_tokens bigint, ids binary",
        tokenize,
    )
    tokenized = stage(
        tokenized.withColumn("row", monotonically_increasing_id()), "tokenized"
    )
    doc_positions, total_tokens = running_offsets(
        tokenized.drop("ids"), ["key", "doc_id", "row"], "doc_tokens", "position"
    )
    layout = SequenceLayout(total_tokens, length)

    def split_into_pieces(
        doc_ids: pa.Array, positions: pa.Array, id_bytes: Ragged
    ) -> list:
        ids = id_bytes.view(compact_dtype)
        doc_starts = np.asarray(positions)
        doc_ends = doc_starts + ids.lengths
        first_seq_ids = layout.sequence_of(doc_starts)
        piece_counts = layout.sequence_of(doc_ends - 1) - first_seq_ids + 1
        doc_idx = np.repeat(np.arange(len(ids)), piece_counts)
        seq_ids = concat_ranges(first_seq_ids, piece_counts)
        seq_starts = layout.start_of(seq_ids)
        piece_starts = np.maximum(seq_starts, doc_starts[doc_idx])
        piece_lengths = (
            np.minimum(layout.start_of(seq_ids + 1), doc_ends[doc_idx]) - piece_starts
        )
        piece_bytes = Ragged(
            ids.values.astype(ID_TYPE), lengths_to_offsets(piece_lengths)
        ).to_binary()
        return [
            doc_ids.take(doc_idx),
            piece_starts - doc_starts[doc_idx],
            piece_lengths,
            ids.lengths[doc_idx],
            seq_ids,
            piece_starts - seq_starts,
            piece_bytes,
        ]

    with_positions = tokenized.join(
        doc_positions.select("row", "position").hint("shuffle_hash"), "row"
    )
    return map_slices(
        with_positions.select("doc_id", "position", "ids"),
        PIECES_SCHEMA,
        split_into_pieces,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per sequence, with its ``ids`` plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )
