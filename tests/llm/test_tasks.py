import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from finloom.llm import frames, tasks
from finloom.llm.columns import text_bytes
from finloom.llm.words import shingle_hashes, split_words
from tests.llm.samples import texts_to_ragged
from tests.support import make_df, rows


@settings(deadline=None)
@given(st.lists(st.text("aAbé \t\n\x00 ", max_size=30), max_size=6))
def test_words_and_shingles_match_builtin_split(texts):
    expected = [text.encode().lower().split() for text in texts]
    words = split_words(texts_to_ragged(texts))
    assert [
        words.vocabulary.take(codes).to_pylist() for codes in words.codes
    ] == expected
    shingles = [
        tuple(row[i : i + 3])
        for row in expected
        for i in range(max(len(row) - 2, min(len(row), 1)))
    ]
    hashes = shingle_hashes(words.hashes(), 3).values.tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_slices_respect_size_limits_without_splitting_rows(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    monkeypatch.setattr(tasks, "SLICE_ROWS", 3)
    batch = pa.record_batch(
        {"content": [bytes(size) for size in (4, 6, 25, 0, 0, 0, 0, 9, 2)]}
    )
    assert [
        batch_slice.lengths.tolist() for _, batch_slice in tasks.iter_slices([batch])
    ] == [[4, 6], [25], [0, 0, 0], [0, 9], [2]]


def test_derived_column_replaces_passthrough_column_with_same_name(spark):
    docs_df = make_df(
        spark,
        "`a.b` array<int>, Size string, text string",
        [([1], "x", "abc"), (None, None, None)],
    )
    result_df = tasks.derive_columns(
        docs_df,
        text_bytes(),
        docs_df.columns,
        "size bigint",
        lambda texts: [texts.lengths],
    )
    assert result_df.columns == ["a.b", "text", "size"]
    assert rows(result_df) == [([1], "abc", 3), (None, None, 0)]


def test_sum_vectors_handles_many_rows_and_empty_input(spark):
    vectors_df = make_df(
        spark, "vector binary", [(np.array([n, 1.0]).tobytes(),) for n in range(100)]
    )
    assert frames.sum_vectors(vectors_df, 2).tolist() == [4950, 100]
    assert frames.sum_vectors(vectors_df.limit(0), 2).tolist() == [0, 0]
