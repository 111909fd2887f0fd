"""Test typical research questions against manually derived answers. All companies and documents are synthetic."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import udf

from finloom.operators import cited_answers, joins, requests, retrieval
from finloom.plans import research
from tests.support import append_parquet_file, rows, utc

PRICES = [
    (date(2022, 1, 3), 900.0, 5_000),
    (date(2025, 3, 3), 100.0, 700),
    (date(2025, 11, 3), 90.0, 30),
]
PRICES += [
    (date(2025, 11, 28), 95.0, 12),
    (date(2025, 12, 26), 81.0, 2),
    (date(2025, 12, 31), 80.0, 1),
]
# Columns: filing ID, ticker, fiscal year, filing date, revenue, net income, assets, debt, cash and R&D expense.
FILINGS = [
    (1, "CD", 2024, None, 1000),
    (2, "CD", 2025, None, 1010, 70, None, 20, None, 55),
]
FILINGS += [
    (3, "EF", 2024, None, 50),
    (4, "EF", 2025, None, 100, None, None, None, None, 60),
]
DOCUMENTS = [
    (
        "10k",
        "CD",
        "## Business\nOur supply chain is long.\n## Risk Factors\nRead on.\n"
        "- Rivals\n- Our supply chain may break\n- New rules\n- Floods",
    ),
    (
        "call_transcripts",
        "CD",
        "[CEO, 00:00:10] Data center demand doubled. Our priority is robots.\n"
        "[CFO, 00:01:00] We expect revenue of $260 to $270 million. One risk is tariffs.",
    ),
    ("10q", "CD", "## Results\nRevenue was $265 million. Data center demand was flat."),
    (
        "annual_report",
        "EF",
        "## Letter\nOur strategic priority is exports. We moved house.",
    ),
]
PEAK_CLOSE_ANSWER = "Highest close: $900.00 on 2022-01-03 [prices]."
REVENUE_ANSWER = "Total revenue: 1,010.00 million USD in fiscal 2025, +1.0% on the year before [filing 2]."
GUIDANCE_QUOTE = '"We expect revenue of $260 to $270 million." [call_transcripts 1:0]'
RISK_QUOTES = [
    f'"{risk}" [10k 0:1, Risk Factors]'
    for risk in ("Rivals", "Our supply chain may break", "New rules")
]
EXPECTED_ANSWERS = {
    "How high was Crate's highest share price over the past 12 months?": (
        "CD. Highest close: $100.00 on 2025-03-03 [prices]."
    ),
    "Which risks regarding its supply chain does Crate disclose in the latest 10-K?": f"CD. {RISK_QUOTES[1]}",
    "Give Crate's max stock price, and has recent guidance justified that valuation?": f"CD. {PEAK_CLOSE_ANSWER} {GUIDANCE_QUOTE}",
    "I hold Crate. Given the last earnings call and financial metrics, should I worry about near-term risks?": (
        "CD. Long-term debt: 20.00 million USD in fiscal 2025 [filing 2]. "
        f"Net income: 70.00 million USD in fiscal 2025 [filing 2]. {REVENUE_ANSWER} "
        '"One risk is tariffs." [call_transcripts 1:0]'
    ),
    "Of Crate and Ember, who has stronger revenue growth, and what are the strategic priorities of management?": (
        f'CD. {REVENUE_ANSWER} "Our priority is robots." [call_transcripts 1:0]\n\n'
        "EF. Total revenue: 100.00 million USD in fiscal 2025, +100.0% on the year before [filing 4]. "
        '"Our strategic priority is exports." [annual_report 3:0, Letter]\n\n'
        "Total revenue, fastest growth first: EF, CD."
    ),
    "How large were Crate's total revenues in its newest 10-K?": f"CD. {REVENUE_ANSWER}",
    "Compare Crate and Ember's R&D expenses in their newest annual filings.": (
        "CD. Research and development: 55.00 million USD in fiscal 2025 [filing 2].\n\n"
        "EF. Research and development: 60.00 million USD in fiscal 2025 [filing 4].\n\n"
        "Research and development, highest first: EF, CD."
    ),
    "List the top 3 risks in Crate's latest 10-K.": f"CD. {' '.join(RISK_QUOTES)}",
    "On the latest earnings call, what did Crate say about data center demand?": (
        'CD. "Data center demand doubled." [call_transcripts 1:0]'
    ),
    "Summarize the guidance on Crate's last call and compare it to what was reported in the 10-Q.": (
        f'CD. "Revenue was $265 million." [10q 2:0, Results] {GUIDANCE_QUOTE}'
    ),
    "What was Crate's volume last month?": "CD. Trading volume: 42 shares from 2025-11-03 to 2025-11-28 [prices].",
    "Where did Crate shares finish last week?": "CD. Last close: $81.00 on 2025-12-26 [prices].",
    "What was Crate's highest price in Q1 2025?": 'CD. Highest close: the period "q1" could not be read.',
    "Which risks around batteries does Crate list? For background: demand doubled.": (
        "CD. Its latest documents do not address this."
    ),
    "What was Crate's revenue last month?": "CD. Total revenue in the previous month: not on record.",
}


@pytest.fixture(scope="module")
def library(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("library")
    append_parquet_file(data_dir, "companies", [("CD", "Crate"), ("EF", "Ember")])
    append_parquet_file(
        data_dir,
        "ticker_prices",
        [(day, "CD", None, close, volume) for day, close, volume in PRICES],
    )
    append_parquet_file(data_dir, "filings_wide", FILINGS)
    parsed_docs = [
        (i, doc_type, ticker, 2025, None, utc(2026, 1, 1), text)
        for i, (doc_type, ticker, text) in enumerate(DOCUMENTS)
    ]
    append_parquet_file(data_dir, "parsed_docs", parsed_docs)
    reference_answers = {1: "Floods", 8: "Demand doubled"}
    append_parquet_file(
        data_dir,
        "questions",
        [
            (i, None, text, None, reference_answers.get(i))
            for i, text in enumerate(EXPECTED_ANSWERS)
        ],
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def answers(spark, library):
    return dict(
        rows(research.write_cited_answers(spark, library), "question_id", "answer")
    )


@pytest.mark.parametrize(
    ("number", "expected"),
    list(enumerate(EXPECTED_ANSWERS.values())),
    ids=range(len(EXPECTED_ANSWERS)),
)
def test_answer_contains_requested_figures_and_quotes(answers, number, expected):
    assert answers[number] == expected


def test_cited_answers_are_scored_for_groundedness_and_correctness(spark, library):
    scored = research.score_cited_answers(spark, library).orderBy("question_id")
    scores = rows(scored, "groundedness", "correctness", "passed")
    assert [scores[i] for i in (0, 1, 8)] == [
        (1.0, None, None),
        (1.0, 0.0, False),
        (1.0, pytest.approx(4 / 6), True),
    ]


def test_non_broadcast_lookups_return_same_answers_without_recomputing_retrieval(
    spark, library, monkeypatch
):
    score_count = spark.sparkContext.accumulator(0)
    sum_matches = retrieval._sum_matches
    counting_udf = udf(
        lambda score: score_count.add(1) or score, "double"
    ).asNondeterministic()
    monkeypatch.setattr(
        retrieval,
        "_sum_matches",
        lambda *args: sum_matches(*args).withColumn("score", counting_udf("score")),
    )
    rows(research.write_cited_answers(spark, library))
    baseline_count = score_count.value

    for module in (cited_answers, requests, retrieval):
        monkeypatch.setattr(
            module,
            "lookup_join",
            partial(joins.lookup_join, broadcast_bytes=0),
            raising=False,
        )
    answers = rows(
        research.write_cited_answers(spark, library), "question_id", "answer"
    )
    assert sorted(answers) == list(enumerate(EXPECTED_ANSWERS.values()))
    assert score_count.value - baseline_count == baseline_count > 0
