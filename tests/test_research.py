"""All questions, documents and model responses in these tests are synthetic."""

import heapq
import logging
from collections import defaultdict
from datetime import date

import pytest

from finloom.operators import retrieval
from finloom.operators.cited_answers import OUT_OF_SCOPE_MESSAGE
from finloom.operators.documents import chunk_documents
from finloom.plans import corpus, research
from tests.support import (
    append_parquet_file,
    assert_rows_equal,
    cosine_similarity,
    count_terms,
    make_df,
    get_planned_shuffles,
    read_records,
    rows,
    utc,
)

COMPANIES = [
    ("AB", "Acmé Tool & Die", ["Big Two", "?", None]),
    ("CD", "Crate", ["big two", "CD.B"]),
    ("EF", "Ember", None),
]


def make_question_rows(*texts):
    return [{"question_id": i, "question": text} for i, text in enumerate(texts)]


@pytest.fixture
def library(spark, tmp_path):
    documents = [
        (
            1,
            "10k",
            "CD",
            2024,
            None,
            utc(2025, 1, 1),
            "## Risks\nSales rose. Supply risks remain.\n## Other\nNothing",
        )
    ]
    documents += [(2, "10k", "CD", 2023, None, utc(2026, 1, 1), "Crate supply risks")]
    append_parquet_file(tmp_path, "parsed_docs", documents)
    append_parquet_file(tmp_path, "companies", COMPANIES)
    append_parquet_file(
        tmp_path,
        "questions",
        make_question_rows(
            "Crate supply risks?",
            "Crate price and supply",
            "Ember risks?",
            "Rival price?",
        ),
    )
    append_parquet_file(
        tmp_path,
        "ticker_prices",
        [(date(2024, 1, 2), "CD", None, 1234.5), (None, "CD", None, float("nan"))],
    )
    append_parquet_file(tmp_path, "filings_wide", [(7, "cd.b", 2024, None, 50)])
    return str(tmp_path)


def test_retrieval_cites_only_latest_documents_or_reports_no_match_status(
    spark, library
):
    report = sorted(rows(research.retrieve_passages(spark, library)))
    assert report[0] == (0, 1, "found", 1, "10k", "Risks", 0, 0.516398)
    assert [row[:3] for row in report[1:]] == [
        (1, 1, "found"),
        (2, 0, "not_found"),
        (3, 0, "out_of_scope"),
    ]


def test_retrieval_does_not_shuffle_individual_terms(spark, library, shuffles):
    research.retrieve_passages(spark, library).checkpoint()
    assert shuffles and not any("term" in shuffle.columns for shuffle in shuffles)


@pytest.mark.parametrize(("splits", "shuffled"), [(1, True), (4, False)])
def test_document_text_is_shuffled_only_to_increase_parallelism(
    spark, splits, shuffled
):
    documents_df = (
        make_df(spark, "parsed_docs", [(i, "10k", f"T{i}") for i in range(8)])
        .repartition(splits)
        .checkpoint()
    )
    planned_shuffles = get_planned_shuffles(retrieval.current_passages(documents_df))
    assert any("text" in shuffle.columns for shuffle in planned_shuffles) == shuffled


def test_retrieval_handles_null_text_and_duplicate_ids(spark, tmp_path):
    texts = [
        (1, "CD", "debt rose again today"),
        (2, "AB", None),
        (3, None, "debt"),
        *[(4, "EF", "a b c debt")] * 2,
    ]
    documents = [
        (doc_id, "10k", ticker, 2024, None, utc(2025, 1, 1), text)
        for doc_id, ticker, text in texts
    ]
    append_parquet_file(
        tmp_path,
        "parsed_docs",
        [*documents, (5, "10q", "CD", None, None, utc(2025, 1, 1), "?!")],
    )
    append_parquet_file(tmp_path, "companies", COMPANIES)
    append_parquet_file(
        tmp_path,
        "questions",
        make_question_rows(
            "Has Crate any debt", "Has Ember any debt", "Acmé Tool Die debt", "", None
        ),
    )
    append_parquet_file(
        tmp_path,
        "questions",
        [(question_id, None, "Has Crate any debt") for question_id in (5, 5, None)],
    )
    report_df = research.retrieve_passages(spark, str(tmp_path)).drop(
        "doc_type", "section", "chunk_no"
    )
    expected = [(0, 1, "found", 1, 0.25), (2, 0, "not_found", None, None)]
    expected += [
        (question_id, 0, "out_of_scope", None, None) for question_id in (3, 4, None)
    ]
    # Matches are summed across rows with the same ID, and each duplicate row appears in the output.
    assert_rows_equal(
        report_df, expected + [(1, 1, "found", 4, 0.5), (5, 1, "found", 1, 0.5)] * 2
    )


def test_answers_cite_sources_and_decline_out_of_scope_questions(
    spark, tmp_path, library
):
    append_parquet_file(
        tmp_path,
        "questions",
        [(4, None, "Rank the Big Two by revenue and debt in 2024")],
    )
    append_parquet_file(
        tmp_path,
        "filings_wide",
        [
            (8, "AB", 2024, None, 30),
            (9, "AB", 2023, None, 40),
            (10, "AB", 2025, None, 99),
        ],
    )
    answers = (
        research.write_cited_answers(spark, library).orderBy("question_id").collect()
    )
    with_quote, with_price, not_found, out_of_scope, comparison = answers
    assert (with_quote.answer, with_quote.citations) == (
        'CD. "Supply risks remain." [10k 1:0, Risks]',
        ["1:0"],
    )
    assert (
        with_price.answer
        == 'CD. Last close: $1,234.50 on 2024-01-02 [prices]. "Supply risks remain." [10k 1:0, Risks]'
    )
    assert with_price.sources == ["documents", "prices"]
    assert (not_found.status, not_found.answer) == (
        "not_found",
        "EF. Its latest documents do not address this.",
    )
    assert (out_of_scope.status, out_of_scope.answer) == (
        "declined",
        OUT_OF_SCOPE_MESSAGE,
    )
    first_paragraph, _, ranking = comparison.answer.split("\n\n")
    assert (
        "Total revenue: 30.00 million USD in fiscal 2024, -25.0% on the year before [filing 8]."
        in first_paragraph
    )
    assert "Long-term debt in 2024: not on record." in first_paragraph
    assert ranking == "Total revenue in 2024, highest first: CD, AB."


def test_model_rewrites_only_answers_with_evidence(spark, library):
    answers_df = research.write_cited_answers(
        spark, library, lambda prompts: ["Rewritten."] * len(prompts)
    )
    assert {
        question_id
        for question_id, answer in rows(answers_df, "question_id", "answer")
        if answer == "Rewritten."
    } == {0, 1}


def test_corpus_search_approximates_brute_force(spark, data_dir):
    chunk_terms = {
        row[:2]: count_terms(row[2])
        for row in rows(
            corpus.chunk_documents(spark, data_dir), "doc_id", "chunk_no", "chunk_text"
        )
    }
    hits_by_question = defaultdict(list)
    for question_id, *hit in sorted(
        rows(research.search_corpus_approx(spark, data_dir).drop("section"))
    ):
        hits_by_question[question_id].append(hit)
    brute_force_total, hits_by_text = 0, {}
    for question in read_records(data_dir, "questions"):
        query_terms, hits = (
            count_terms(question["question"]),
            hits_by_question[question["question_id"]],
        )
        scores = {
            key: cosine_similarity(query_terms, counts)
            for key, counts in chunk_terms.items()
        }
        brute_force_total += sum(heapq.nlargest(5, scores.values()))
        assert [rank for rank, *_ in hits] == list(
            range(1, min(5, sum(map(bool, scores.values()))) + 1)
        )
        assert [score for *_, score in hits] == pytest.approx(
            [scores[doc_id, chunk_no] for _, doc_id, chunk_no, _ in hits]
        )
        assert hits == sorted(hits, key=lambda hit: (-hit[3], hit[1], hit[2]))
        assert hits_by_text.setdefault(question["question"], hits) == hits
    assert (
        sum(hit[3] for hits in hits_by_question.values() for hit in hits)
        >= 0.9 * brute_force_total
    )


@pytest.mark.parametrize(("repeats", "attempts"), [(range(1, 10), 2), ([1] * 9, 1)])
def test_corpus_search_increases_depth_for_champion_list_misses_but_not_duplicates(
    spark, caplog, repeats, attempts
):
    texts = [f"{term} " * count for term in "abcd" for count in repeats] + [
        "a b c d"
    ] * 7
    chunks_df = chunk_documents(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )
    with caplog.at_level(logging.INFO, "finloom"):
        hits_df = retrieval.search_corpus(
            make_df(spark, "questions", make_question_rows("d c b a", "z", None)),
            chunks_df,
        )
    assert sorted(rows(hits_df, "question_id", "hit_rank", "doc_id", "score")) == [
        (0, n, 35 + n, 1.0) for n in range(1, 6)
    ]
    assert caplog.text.count("Search depth") == attempts


def test_finds_passages_combining_common_terms_without_increasing_depth(
    spark, caplog, monkeypatch
):
    monkeypatch.setattr(retrieval, "FAVOURITES", 50, raising=False)
    monkeypatch.setattr(retrieval, "BLOCK_QUESTIONS", 16, raising=False)
    texts = [f"{term} " * count for term in "abcd" for count in range(1, 151)]
    texts += ["a b c d " * count for count in range(1, 6)] + ["a b c d name7", "?"]
    chunks_df = chunk_documents(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )
    questions_df = make_df(
        spark, "questions", make_question_rows(*(f"a b c d name{i}" for i in range(60)))
    )
    with caplog.at_level(logging.INFO, "finloom"):
        hits_df = retrieval.search_corpus(questions_df, chunks_df).select(
            "question_id", "hit_rank", "doc_id", "score"
        )
    expected = [
        (i, n + 1, 600 + n, 0.8**0.5) for i in range(60) for n in range(5) if i != 7
    ]
    assert_rows_equal(
        hits_df,
        [
            *expected,
            (7, 1, 605, 1.0),
            *((7, n + 2, 600 + n, 0.8**0.5) for n in range(4)),
        ],
    )
    assert (
        caplog.text.count("Search depth") == caplog.text.count("Search depth 8 ") == 2
    )
