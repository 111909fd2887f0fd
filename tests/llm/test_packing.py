from itertools import pairwise, product

import numpy as np
import pytest

from finloom.llm.hilbert import hilbert_keys
from finloom.llm.packing import assemble_sequences, pack_documents
from finloom.llm.queries import BYTE_TOKENIZER
from finloom.llm.tokenizing import tokenizer_file
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    packed,
    generate_text,
)
from tests.support import assert_rows_equal, rows


def pack_records(spark, records, sequence_length):
    return pack_documents(
        make_documents_df(spark, records),
        tokenizer_file(BYTE_TOKENIZER),
        sequence_length,
        end_id=0,
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 5), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


@pytest.mark.usefixtures("many_partitions")
def test_packs_every_token_once_without_padding(spark):
    records = make_edge_case_rows() + [(99, "a hot row")] * 300
    segments_df = pack_records(spark, records, 100)
    reconstructed, sequences = [], {}
    for doc_id, start, length, total_tokens, sequence_id, offset, ids in sorted(
        rows(segments_df), key=lambda segment: segment[4:6]
    ):
        if start == 0:
            reconstructed.append([doc_id, total_tokens, b""])
        assert reconstructed[-1][:2] == [doc_id, total_tokens]
        assert (
            len(reconstructed[-1][2]),
            len(sequences.get(sequence_id, b"")),
            len(ids),
        ) == (4 * start, 4 * offset, 4 * length)
        reconstructed[-1][2] += ids
        sequences[sequence_id] = sequences.get(sequence_id, b"") + ids

    encoded = reference_token_ids(BYTE_TOKENIZER, [text for _, text in records])
    expected = [
        (doc_id, len(ids) + 1, packed([*ids, 0]))
        for (doc_id, _), ids in zip(records, encoded)
    ]
    assert_rows_equal(map(tuple, reconstructed), expected)
    assert list(sequences) == list(range(len(sequences)))
    remainder_lengths = [len(ids) // 4 for ids in sequences.values() if len(ids) != 400]
    assert sum(remainder_lengths) < 100
    assert all(length.bit_count() == 1 for length in remainder_lengths)
    assert (
        dict(rows(assemble_sequences(segments_df), "sequence_id", "ids")) == sequences
    )


def test_similar_documents_are_packed_together(spark):
    transforms = [
        str,
        str.upper,
        lambda text: " ".join(str(len(word) * 37) for word in text.split()),
    ]
    segments_df = pack_records(
        spark, [(i, transforms[i % 3](generate_text(i, 300))) for i in range(90)], 1024
    )
    categories = [
        doc_id % 3
        for (doc_id,) in rows(
            segments_df.where("start = 0").orderBy("sequence_id", "offset"), "doc_id"
        )
    ]
    assert sum(a == b for a, b in pairwise(categories)) >= 80


def test_empty_input_returns_no_segments(spark):
    assert rows(pack_records(spark, [], 8)) == []
