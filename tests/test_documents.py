"""Tests for document processing. All filings, call remarks, corrupt files and model responses are synthetic."""

import json
import re
from decimal import Decimal

import numpy as np
import pytest
from finloom.operators import documents, transcripts
from finloom.operators.prose_extraction import extract_from_prose
from finloom.plans import corpus
from tests.support import (
    assert_rows_equal,
    cosine_similarity,
    count_terms,
    make_df,
    land,
    rows,
)

SCANNED_PDF_BYTES = b"%PDF\xff\xfe"


def make_parsed_docs_df(spark, *texts, doc_type="10k"):
    records = [
        {"doc_id": i, "doc_type": doc_type, "ticker": f"T{i}", "text": text}
        for i, text in enumerate(texts)
    ]
    return make_df(spark, "parsed_docs", records)


def test_custom_decoder_errors_are_recorded_per_file(spark):
    def decoder(content):
        return content.decode("utf-16").split("|")

    files = make_df(
        spark,
        "path string, content binary",
        [("docs/10k/a.pdf", "a|b".encode("utf-16")), ("docs/b.pdf", b"x")],
    )
    parsed_row, failed_row = rows(documents.parse_documents(files, decoder))
    assert parsed_row == ("docs/10k/a.pdf", "10k", ["a", "b"], None)
    assert failed_row[1:3] == (None, None)
    assert failed_row[3].startswith("UnicodeDecodeError")


def test_missing_decoder_dependency_fails_job(spark):
    def decoder(content):
        raise ModuleNotFoundError("No module named 'reader'")

    with pytest.raises(Exception, match="No module named 'reader'"):
        documents.parse_documents(
            make_df(spark, "path string, content binary", [("a.pdf", b"x")]), decoder
        ).collect()


def test_chunks_cover_each_section_and_stop_at_its_end(spark):
    spans = {
        1: [(0, 1)],
        200: [(0, 200)],
        201: [(0, 200), (160, 41)],
        361: [(0, 200), (160, 200), (320, 41)],
    }
    chunks = documents.chunk_documents(
        make_parsed_docs_df(
            spark, *("\n".join(map(str, range(length))) for length in spans)
        )
    )
    expected = [
        (
            doc_id,
            chunk_no,
            None,
            start,
            count,
            " ".join(map(str, range(start, start + count))),
        )
        for doc_id, windows in enumerate(spans.values())
        for chunk_no, (start, count) in enumerate(windows)
    ]
    assert_rows_equal(chunks, expected)


def test_headings_start_sections_and_are_excluded_from_chunk_text(spark):
    text = "## First \r\na b,\x0bc\n## Empty\n \n## \n ## d\n### e\n## Last"
    chunks = documents.chunk_documents(
        make_parsed_docs_df(spark, text, None, "", " \n")
    )
    assert rows(chunks, "chunk_no", "section", "chunk_text") == [
        (0, "First", "a b, c"),
        (1, "", "## d ### e"),
    ]
    with pytest.raises(ValueError, match="overlap"):
        documents.chunk_documents(chunks, size=5, overlap=5)


def test_embeddings_approximate_term_count_cosine_similarity(spark, data_dir):
    counts = {
        row[:2]: count_terms(row[2])
        for row in rows(
            corpus.chunk_documents(spark, data_dir), "doc_id", "chunk_no", "chunk_text"
        )
    }
    embeddings = rows(corpus.embed_chunks(spark, data_dir))
    assert {row[:2]: row[2] for row in embeddings} == {
        key: count.total() for key, count in counts.items()
    }
    vectors = {row[:2]: np.array(row[3]) for row in embeddings}
    assert np.allclose(
        [np.linalg.norm(vectors[key]) for key in counts],
        [bool(count) for count in counts.values()],
    )
    pairs = [
        ((doc_id, i), (doc_id, i + 1))
        for doc_id, i in counts
        if (doc_id, i + 1) in counts
    ]
    assert (
        np.mean(
            [
                abs(vectors[a] @ vectors[b] - cosine_similarity(counts[a], counts[b]))
                for a, b in pairs
            ]
        )
        < 0.06
    )


def test_embedding_has_unit_norm_when_terms_cancel(spark):
    passages = ["B, a!", "a b", "?!", *(f"a w{n}" for n in range(3_000))]
    embeddings = documents.embed_chunks(
        make_df(spark, "chunk_text string", [(text,) for text in passages])
    )
    first, second, blank, *others = (
        vector for (vector,) in rows(embeddings, "embedding")
    )
    assert first == second
    assert blank == [0.0] * 256
    assert np.allclose(np.linalg.norm(others, axis=1), 1)


def get_shuffle_write_bytes(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorList(True).head().totalShuffleWrite()


def test_risks_are_extracted_from_all_risk_sections_in_order(spark):
    text = "- not a risk\n## RISK FACTORS \r\n- same \r\n - indented\n## Other\n- no\n"
    text += "## risk factors\n- same\n- third\n- fourth"
    risks = documents.top_disclosed_risks(
        make_parsed_docs_df(spark, text, None)
    ).select("doc_id", "risk_rank", "risk")
    assert_rows_equal(
        risks, [(0, 1, "same"), (0, 2, "same"), (0, 3, "third"), (1, 0, None)]
    )


def test_extracts_figures_from_prose_and_nonstandard_layouts(spark):
    text = "Net sales were about $4.1 billion. We set aside $9 million of capex.\n"
    text += "| Total assets | $1,200 |\nFiscal year: FY2024\n"
    text += "Backlog for New Widgets stood at $7 million. Net income rose 5%. Employees: see note 4"
    extracted = extract_from_prose(make_parsed_docs_df(spark, text, None)).select(
        "field", "figure"
    )
    assert_rows_equal(
        extracted,
        [
            ("total_revenue", 4100),
            ("capex", 9),
            ("total_assets", 1200),
            ("fiscal_year", 2024),
            ("backlog", 7),
        ],
    )


def test_prose_amounts_are_parsed_with_scale_and_sign(spark):
    expected = {
        "Total revenue was $5,000,000.": "5.00",
        "Total revenue was $4.1B.": "4100.00",
        "Net sales reached US$750K this year.": "0.75",
        "Net income was $2.10 per share.": None,
        "Net income was $2.10 per diluted share, or $40 million.": None,
        "Net income was ($3.5 million).": "-3.50",
        "We had a net loss of $12M.": "-12.00",
        "Net income: $(7) million": "-7.00",
        "(in thousands)\n| Total assets | $1,200 |": "1.20",
    }
    extracted = extract_from_prose(make_parsed_docs_df(spark, *expected)).select(
        "doc_id", "figure"
    )
    assert_rows_equal(
        extracted,
        [(i, Decimal(figure)) for i, figure in enumerate(expected.values()) if figure],
    )


def test_one_value_per_field_is_marked_primary(spark):
    sentences = [
        "Backlog for Widgets stood at $7 million.",
        "Backlog was $90 million.",
        "Backlog was $80 million then.",
    ]
    extracted = extract_from_prose(
        make_parsed_docs_df(spark, " ".join(sentences * 2))
    ).select("figure", "sentence", "is_primary")
    assert_rows_equal(extracted, zip([7, 90, 80], sentences, [False, True, False]))


def test_model_extraction_covers_full_text_and_rejects_hallucinated_values(spark):
    def fake_model(prompts):
        matches = (re.search(r"earned (\S+( billion)?)", prompt) for prompt in prompts)
        return [
            (
                json.dumps({"net_income": match[1], "total_assets": "$99"})
                if match
                else "Nothing here"
            )
            for match in matches
        ]

    filings = make_parsed_docs_df(
        spark,
        "word " * 998 + "earned $2 billion " + "word " * 2_000 + "earned $3,000,000",
    )
    extracted = extract_from_prose(filings, model=fake_model).select(
        "field", "figure", "method"
    )
    assert_rows_equal(
        extracted, [("net_income", 2000, "model"), ("net_income", 3, "model")]
    )


def test_transcript_remarks_require_speaker_and_timestamp(spark):
    transcript = "growth\n[Head of IR, 00:01:02]  Growth, DEBT and more debt. \r\n"
    transcript += "[CFO, 1:02] growth\n[CEO, 00:00:09] outgrowth costs"
    themes = transcripts.transcript_themes(make_parsed_docs_df(spark, transcript))
    remark = ("[Head of IR, 00:01:02]", "Growth, DEBT and more debt.")
    assert_rows_equal(
        themes, [(0, 2, "growth", *remark), (0, 2, "capital_allocation", *remark)]
    )


def test_guidance_bound_inherits_missing_unit_from_other_bound(spark):
    transcript = "[CFO, 00:00:01] We EXPECT Revenue of $1.2 to $1.1 billion, expect eps of $2 to $3. "
    transcript += "Expect capex of $900 million to $1.1 billion."
    ranges = transcripts.guidance_ranges(
        make_parsed_docs_df(
            spark, transcript, "[CFO, 00:00:02] We expect revenue of $5 million."
        )
    )
    expected = [
        (1, "revenue", 1100.0, 1200.0, 1150.0),
        (2, "eps", 2.0, 3.0, 2.5),
        (3, "capex", 900.0, 1100.0, 1000.0),
    ]
    assert (
        rows(ranges, "range_no", "metric", "range_low", "range_high", "midpoint")
        == expected
    )
