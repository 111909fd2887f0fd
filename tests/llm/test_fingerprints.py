import pytest
from pyspark.sql.functions import col, lit

from finloom.llm import fingerprints as prints
from tests.llm.samples import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, rows


def make_shingle_text(start, stop):
    """Build a text with one distinct shingle for each index in ``range(start, stop)``."""
    return " ".join(f"w{i}" for i in range(start, stop + 4))


def compare_sketches(spark, pairs, k):
    sketches_df = make_df(spark, "a string, b string", pairs).select(
        *(prints.sketch(col(n), k).alias(n) for n in "ab")
    )
    a, b = col("a"), col("b")
    return rows(
        sketches_df.select(
            prints.estimate_jaccard(a, b, k),
            prints.estimate_containment(a, b, k),
            prints.estimate_distinct_count(a, k),
        )
    )


def test_small_sets_are_compared_exactly(spark):
    expected = {
        (make_shingle_text(0, 10), make_shingle_text(5, 25)): (0.2, 0.5, 10.0),
        ("a B\tc", "A b\nc "): (1.0, 1.0, 1.0),
        ("a b c", "a b"): (0.0, 0.0, 1.0),
        ("x " * 500, "x " * 5): (1.0, 1.0, 1.0),
        (None, " "): (1.0, 1.0, 0.0),
        ("a", None): (0.0, 0.0, 1.0),
    }
    assert compare_sketches(spark, list(expected), 32) == list(expected.values())


def test_large_set_estimates_are_within_tolerance(spark):
    pairs = [
        (make_shingle_text(0, 20_000), make_shingle_text(shift, shift + 30_000))
        for shift in (0, 10_000, 20_000)
    ]
    for (jaccard, containment, count), intersection_size in zip(
        compare_sketches(spark, pairs, 1024), (20_000, 10_000, 0)
    ):
        assert jaccard == pytest.approx(
            intersection_size / (50_000 - intersection_size), abs=0.05
        )
        assert containment == pytest.approx(intersection_size / 20_000, abs=0.06)
        assert count == pytest.approx(20_000, rel=0.1)


def test_merged_partial_sketches_equal_full_sketch(spark):
    parts = [(1, make_shingle_text(i, i + 50)) for i in range(0, 1_000, 50)] + [
        (None, make_shingle_text(0, 3)),
        (None, make_shingle_text(2, 9)),
        (2, None),
    ]
    expected_df = prints.fingerprint_documents(
        make_documents_df(
            spark,
            [
                (1, make_shingle_text(0, 1_000)),
                (None, make_shingle_text(0, 9)),
                (2, ""),
            ],
        )
    )
    assert_rows_equal(
        prints.merge_sketches_by_key(
            prints.fingerprint_documents(make_documents_df(spark, parts)), ["doc_id"]
        ),
        rows(expected_df),
    )
    merged_sketch = prints.merge(
        prints.sketch(lit(make_shingle_text(0, 400))),
        prints.sketch(lit(make_shingle_text(400, 1_000))),
    )
    assert rows(expected_df.where(col("sketch") == merged_sketch), "doc_id") == [(1,)]


def test_sketches_edge_case_rows_without_python_udfs(spark, capsys):
    records = make_edge_case_rows()
    sketches_df = prints.fingerprint_documents(
        make_documents_df(spark, records), keep=["text", "sketch"]
    )
    text_sketch_pairs = rows(
        sketches_df.select("text", prints.sketch_to_hex(col("sketch")))
    )
    assert len(text_sketch_pairs) == len(records)
    assert len(set(text_sketch_pairs)) == len({text for _, text in records})
    assert (
        max(len(sketch_hex) for _, sketch_hex in text_sketch_pairs)
        == 16 * prints.SKETCH_SIZE
    )
    assert prints.fingerprint_documents(make_documents_df(spark, [])).isEmpty()
    sketches_df.explain()
    assert "Python" not in capsys.readouterr().out
