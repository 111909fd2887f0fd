import zlib
from itertools import accumulate

import numpy as np
import pytest

from finloom.llm import addressable_codes as codes
from finloom.llm import queries
from finloom.llm.queries import WORD_TOKENIZER
from finloom.llm.token_files import (
    TokenFile,
    read_token_set,
    read_tokens_at,
    write_token_set,
)
from finloom.llm.tokenizing import tokenizer_file
from tests.llm.samples import (
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
    packed,
)
from tests.support import assert_rows_equal, make_df, read_records, rows


@pytest.mark.parametrize(("count", "bits"), [(1, 32), (64, 8), (65, 9), (200_000, 32)])
def test_encoded_values_support_random_access(count, bits):
    rng = np.random.default_rng(count)
    values = (
        rng.integers(2**bits, size=count) >> rng.integers(bits, size=count)
    ).astype(np.uint32)
    levels = codes.encode(values)
    positions = rng.permutation(count)
    assert np.array_equal(codes.access(levels, positions), values[positions])
    for start, stop in [
        (0, count),
        (count, count),
        *np.sort(rng.integers(count + 1, size=(20, 2))),
    ]:
        assert np.array_equal(
            codes.access_range(levels, start, stop - start), values[start:stop]
        )


def test_edge_case_rows_round_trip_through_compact_files_in_id_order(spark, uploads):
    records = make_edge_case_rows() + [(99, "a hot row")] * 300
    path = str(uploads / "tokens")
    manifest_df = write_token_set(
        make_documents_df(spark, records),
        path,
        tokenizer_file(WORD_TOKENIZER),
        2,
        file_tokens=500,
    )
    # Simulate an orphan file from a failed task; it is not listed in the manifest.
    (uploads / "tokens/files/lost.dac").write_bytes(b"half a file")
    doc_ids, offsets, lengths, token_ids = zip(
        *sorted(rows(read_token_set(spark, path)), key=lambda row: row[1])
    )

    encoded = reference_token_ids(WORD_TOKENIZER, [text for _, text in records])
    assert_rows_equal(
        zip(doc_ids, token_ids),
        [(doc_id, packed([*row, 2])) for (doc_id, _), row in zip(records, encoded)],
    )
    assert list(doc_ids) == sorted(
        doc_ids, key=lambda doc_id: (doc_id is not None, doc_id)
    )
    assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
    assert manifest_df.count() > 4
    assert sum(size for (size,) in rows(manifest_df, "n_bytes")) < 1.6 * sum(lengths)

    token_stream = np.frombuffer(b"".join(token_ids), "<u4").tolist()
    valid_positions = [0, 0, *range(1, len(token_stream), 97), len(token_stream) - 1]
    positions_df = make_df(
        spark, "position bigint", zip([*valid_positions, -1, None, len(token_stream)])
    )
    assert_rows_equal(
        read_tokens_at(positions_df, path),
        [(position, token_stream[position]) for position in valid_positions],
    )
    with pytest.raises(ValueError, match="not a token file"):
        TokenFile.open((uploads / "tokens/files/lost.dac").as_uri())


def test_empty_token_set_is_readable_and_cannot_be_overwritten(spark, folder):
    args = make_documents_df(spark, []), folder.path, tokenizer_file(WORD_TOKENIZER), 2
    write_token_set(*args)
    assert rows(read_token_set(spark, folder.path)) == []
    with pytest.raises(FileExistsError):
        write_token_set(*args)


def test_query_returns_offset_length_and_checksum_per_document(spark, data_dir):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")
        )
    )
    token_ids = [[*row, 2] for row in reference_token_ids(WORD_TOKENIZER, texts)]
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(zlib.crc32, map(packed, token_ids)),
    )
    assert_rows_equal(queries.token_file_digests(spark, data_dir), expected)
