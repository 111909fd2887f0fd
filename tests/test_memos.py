"""All call transcripts, memos and model responses in this module are synthetic test data."""

import json
import re
from collections import defaultdict
from unittest.mock import patch

import duckdb

from finloom.functions.text import CITATION
from finloom.jobs.memos import write_complete_memos, write_memos
from finloom.operators import memo_checks
from finloom.operators.facts import current_facts
from finloom.operators.guidance import spoken_guidance_vs_actual
from finloom.operators.investment_view import investment_views
from finloom.operators.memo_lines import FACT_SOURCE
from finloom.operators.ordering import top_per_key
from finloom.plans import corpus
from finloom.plans.definitions import load_sql_definition
from tests.support import assert_rows_equal, make_df, rows

CALL_TRANSCRIPT = """\
[CEO, 00:00:10] Orders climbed 12%. Growth was strong. Backlog is a record $1,200 million.
[CFO, 00:01:00] We plan a launch. Supply is tight. Pricing is under pressure. Supply may stay so.
[Analyst, 00:02:00] Is demand weak? Is demand slow? Is demand soft?"""
MEMO = """\
## 1) Summary
Hold.
## 2) Scorecard
| a |
|---|
| b |
## 3) Trends
Up 12% [CEO, 00:00:10]
## 4) Commentary
## 5) Guidance
Midpoint $5.50 per share
## 6) Flags
- Backlog of $1200 million [CEO, 00:00:10]
"""


def make_transcripts_df(spark, *transcripts):
    return make_df(
        spark,
        "parsed_docs",
        [
            (doc_id, "call_transcripts", "A", 2024, 4, None, text)
            for doc_id, text in enumerate(transcripts)
        ],
    )


def memos(spark, *responses, doc_id=0):
    return make_df(
        spark,
        "agent_outputs",
        [
            {"output_id": i, "doc_id": doc_id, "response": text}
            for i, text in enumerate(responses)
        ],
    )


def assert_well_formed(memo):
    assert len(memo.split()) <= 800
    assert re.findall(r"(?m)^## (\d)\)", memo) == list("123456")
    assert len(memo.split("## 2)")[0].split()) <= 120


def test_memo_counts_and_citations_match_reference_queries(spark, data_dir):
    with duckdb.connect() as conn:
        for table in ("parsed_docs", "earnings_facts"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        for query_name in ("earnings_scorecard", "signal_flags", "transcript_themes"):
            conn.sql(f"CREATE TABLE {query_name} AS {load_sql_definition(query_name)}")
        expected_counts = conn.sql(
            """SELECT doc_id, count(*) FILTER (mark = 'Beat'), count(*) FILTER (mark = 'Miss'),
                      count(*) FILTER (mark = 'green'), count(*) FILTER (mark = 'red'),
                      (SELECT count(*) FROM transcript_themes t WHERE t.doc_id = d.doc_id)
               FROM parsed_docs d
               LEFT JOIN (SELECT *, verdict AS mark FROM earnings_scorecard
                          UNION ALL BY NAME SELECT *, color AS mark FROM signal_flags)
               USING (ticker, fiscal_year, fiscal_quarter)
               WHERE doc_type = 'call_transcripts' GROUP BY doc_id"""
        ).fetchall()
        citations_by_doc = defaultdict(list)
        for doc_id, _, citations in conn.sql(
            "SELECT doc_id, theme, list(citation) FROM transcript_themes GROUP BY ALL"
        ).fetchall():
            citations_by_doc[doc_id].append(set(citations))
    memo_rows = rows(corpus.analyst_memos(spark, data_dir))
    assert_rows_equal([row[:6] for row in memo_rows], expected_counts)
    for doc_id, beat_count, *_, memo in memo_rows:
        assert_well_formed(memo)
        memo_citations = set(re.findall(CITATION, memo))
        assert all(
            memo_citations & theme_citations
            for theme_citations in citations_by_doc[doc_id]
        )
        assert memo_citations <= set().union(*citations_by_doc[doc_id])
        assert memo.count("| Beat |") == beat_count


def make_fact_row(year, quarter, kind, metric, amount, segment=None):
    return (
        "A",
        year,
        quarter,
        kind,
        segment,
        metric,
        amount,
        amount,
        amount + 2,
        "usd_millions",
    )


def make_facts_df(spark, facts):
    return make_df(
        spark, "earnings_facts", [(i, *values) for i, values in enumerate(facts)]
    )


def test_memo_includes_all_content_within_word_limit(spark, warehouse):
    facts = [
        make_fact_row(
            2024,
            4,
            "reported",
            "revenue",
            10 + n,
            f"Segment {n} of the long named kind",
        )
        for n in range(10)
    ]
    facts += [make_fact_row(2025, 1, "guidance", f"metric{n}", 119) for n in range(6)]
    sentence = "Our growth came from " + "many " * 40 + "places."
    ((*_, memo),) = rows(
        write_memos(
            make_transcripts_df(spark, f"[CEO, 00:00:01] {sentence}"),
            make_facts_df(spark, facts),
            warehouse,
        )
    )
    assert_well_formed(memo)
    assert re.findall(r"Segment (\d) of the long named kind", memo) == list(
        "9876543210"
    )
    assert re.findall(r"metric(\d): midpoint 120", memo) == list("012345")
    assert sentence in memo


def test_memos_shuffle_only_required_facts_and_lines(spark, warehouse, shuffles):
    facts = [
        make_fact_row(2024, 3, "reported", "revenue", n, f"Segment {n}")
        for n in range(100)
    ]
    facts += [
        make_fact_row(2024, 4, "reported", metric, 5, "Tools")
        for metric in ("revenue", "units_sold")
    ]
    with (
        patch(
            "finloom.operators.memo_lines.current_facts", wraps=current_facts
        ) as current_facts_spy,
        patch(
            "finloom.operators.memos.top_per_key", wraps=top_per_key
        ) as top_per_key_spy,
    ):
        write_memos(
            make_transcripts_df(spark, CALL_TRANSCRIPT),
            make_facts_df(spark, facts),
            warehouse,
        )
    assert shuffles and not any("line_item" in shuffle.columns for shuffle in shuffles)
    assert set(rows(current_facts_spy.call_args.args[0], "metric")) == {("revenue",)}
    assert set(rows(top_per_key_spy.call_args.args[0], "fiscal_quarter")) == {(3,)}


def test_memos_handle_nulls_duplicates_and_segment_overflow(spark, warehouse):
    facts = [
        make_fact_row(2024, 3, "reported", "revenue", n + 1, f"Segment {n}")
        for n in range(100)
    ]
    facts += [
        make_fact_row(2024, 4, "reported", "revenue", 5, segment)
        for segment in ("Tools", "", "Dies")
    ]
    facts += [
        make_fact_row(2024, 4, "reported", None, 5, "Tools"),
        make_fact_row(2024, 4, "reported", "users", 100),
    ]
    facts += [make_fact_row(2025, 1, "guidance", "users", 119)]
    calls = [
        (0, "A", 3, ""),
        *[(1, "A", 4, None)] * 2,
        (2, None, 4, None),
        (3, "A", None, None),
    ]
    documents = [
        (doc_id, "call_transcripts", ticker, 2024, quarter, None, text)
        for doc_id, ticker, quarter, text in calls
    ]
    facts_df = make_facts_df(spark, facts)
    memos_df = write_memos(
        make_df(spark, "parsed_docs", documents), facts_df.union(facts_df), warehouse
    )
    truncated_memo, regular_memo, duplicate_memo, *null_key_memos = (
        memo for _, memo in sorted(rows(memos_df, "doc_id", "memo"))
    )
    listed_segments = [int(n) for n in re.findall(r"Segment (\d+)", truncated_memo)]
    assert (
        listed_segments == list(range(99, 99 - len(listed_segments), -1))
        and f"- {100 - len(listed_segments)} more in the detail table" in truncated_memo
    )
    assert regular_memo == duplicate_memo and re.findall(
        r"- (\w*): revenue 5,", regular_memo
    ) == ["", "Dies", "Tools"]
    assert "- users: midpoint 120, implying null YoY, +20.0% QoQ" in regular_memo
    assert ["- Segment revenue: null" in memo for memo in null_key_memos] == [
        True,
        True,
    ]
    section_counts_df = warehouse.table("analyst_memo_lines").groupBy("section").count()
    assert_rows_equal(
        section_counts_df, [("segments", 103), ("scorecard", 7), ("guidance", 1)]
    )


def test_complete_memo_includes_investment_view_and_cites_every_figure(
    spark, warehouse
):
    metrics = {
        3: {"units_sold": 1_000_000, "unit_price": 10, "fx_rate": 1, "revenue": 10}
    }
    metrics[4] = {
        "units_sold": 2_000_000,
        "unit_price": 11,
        "fx_rate": 2,
        "revenue": 44,
    }
    facts = [
        make_fact_row(2024, quarter, "reported", *item, "Tools")
        for quarter in metrics
        for item in metrics[quarter].items()
    ]
    facts += [
        make_fact_row(2024, 4, "reported", *item)
        for item in {"revenue": 44, "users": 2_000_000, "backlog": 9}.items()
    ]
    facts += [
        make_fact_row(2024, 3, "reported", "backlog", 8),
        make_fact_row(2025, 1, "guidance", "revenue", 54),
    ]
    memos_df = write_complete_memos(
        make_transcripts_df(spark, CALL_TRANSCRIPT),
        make_facts_df(spark, facts),
        warehouse,
    )
    ((decision, memo),) = rows(memos_df, "decision", "memo")
    assert_well_formed(memo)
    assert decision == "Hold"
    for line in [
        "- Decision: Hold, with confidence 30%",
        '- Catalyst: "We plan a launch." [CFO, 00:01:00]',
        '- Risk, supply: "Supply is tight." [CFO, 00:01:00]',
        "volume +10.0, price +2.0, FX +22.0 [facts 2024 Q4]",
        "- Unit economics: USD 22 per user,",
        "midpoint 55, implying null YoY, +25.0% QoQ",
        "against consensus null [facts 2025 Q1]",
        "- Green: backlog_durable, from 8 to 9 [facts 2024 Q4]",
    ]:
        assert line in memo


def test_complete_memos_follow_guidelines(spark, data_dir):
    memos_df = corpus.complete_analyst_memos(spark, data_dir).selectExpr(
        "doc_id AS output_id", "memo AS response"
    )
    checks_df = memo_checks.check_guidelines(
        memos_df, f"{CITATION}|{FACT_SOURCE}"
    ).drop("output_id", "units_ok", "passed")
    assert set(rows(checks_df)) == {(True,) * 7}


def test_spoken_guidance_is_compared_with_next_quarter_actuals(spark):
    transcript = "[CFO, 00:00:01] We expect revenue of $1.1 to $1.2 billion, "
    transcript += "expect EPS of $2 to $3, expect capex of $5 to $6."
    facts = [
        make_fact_row(2025, 1, "reported", "revenue", 1250),
        make_fact_row(2025, 1, "reported", "eps_diluted", 2),
    ]
    facts += [
        make_fact_row(2024, 4, "reported", "revenue", 1150),
        make_fact_row(2025, 1, "consensus", "capex", 5),
    ]
    comparison_df = spoken_guidance_vs_actual(
        make_transcripts_df(spark, transcript),
        current_facts(make_facts_df(spark, facts)),
    )
    expected = [
        ("revenue", "above", 100.0),
        ("eps_diluted", "within", -0.5),
        ("capex", "unreported", None),
    ]
    assert_rows_equal(comparison_df.select("metric", "outcome", "gap"), expected)
    assert set(rows(comparison_df, "fiscal_year", "fiscal_quarter", "citation")) == {
        (2025, 1, "[CFO, 00:00:01]")
    }


def test_memo_stays_within_limits_on_oversized_input(spark, warehouse):
    long_name = "very long name\n## 2) " * 9
    facts = [
        make_fact_row(2024, 4, "reported", "revenue", n, f"{long_name}{n}")
        for n in range(40)
    ]
    facts += [
        make_fact_row(2025, 1, "guidance", metric, 119)
        for metric in ["revenue", *(f"{long_name}{n}" for n in range(40))]
    ]
    facts += [make_fact_row(2024, 4, "reported", "revenue", 100)]
    transcript = (
        "[CEO, 00:00:01] growth demand cost debt [CFO,\t00:00:09] " + "word " * 2_000
    )
    ((*_, memo),) = rows(
        write_memos(
            make_transcripts_df(spark, transcript),
            make_facts_df(spark, facts),
            warehouse,
        )
    )
    assert_well_formed(memo)
    listed_revenues = [int(amount) for amount in re.findall(r": revenue (\d+),", memo)]
    assert (
        f"- {40 - len(listed_revenues)} more in the detail table, with revenue {sum(range(40)) - sum(listed_revenues)}\n"
        in memo
    )
    assert (
        warehouse.table("analyst_memo_lines")
        .where("section IN ('segments', 'guidance')")
        .count()
        == 81
    )
    assert set(re.findall(CITATION, memo)) == {"[CEO, 00:00:01]"}
    assert "| Revenue | 100 | NA | NA | null | null |" in memo
    assert "- Revenue: midpoint 120, implying null YoY, +20.0% QoQ" in memo


def test_each_guideline_check_fails_independently(spark):
    memos_by_violation = {
        None: MEMO.replace("Hold.", "word " * 120).replace("\n", "\r\n"),
        "length_ok": MEMO.replace("Up", "word " * 800),
        "summary_ok": MEMO.replace("Hold.", "word " * 121),
        "headers_ok": MEMO + "## 1) Again\nnot a bullet 5",
        "scorecard_ok": MEMO.replace("| b |", " | b |"),
        "citations_ok": MEMO.replace("12% [CEO, 00:00:10]", "12% [CEO, 0:10]"),
        "units_ok": MEMO.replace("$5.50 per share", "$5.50"),
        "midpoints_ok": MEMO.replace("Midpoint", "About"),
        "flags_ok": MEMO + "not a bullet",
    }
    checks_df = memo_checks.check_guidelines(memos(spark, *memos_by_violation.values()))
    for violation, result in zip(memos_by_violation, checks_df.collect(), strict=True):
        assert [name for name in memo_checks.GUIDELINES if not result[name]] == (
            [violation] if violation else []
        )
        assert result.passed == (violation is None)
    assert set(rows(memo_checks.guideline_report(checks_df), "failed_rows")) == {(1,)}


def test_citations_must_exist_and_support_cited_figures(spark):
    memos_df = memos(
        spark,
        MEMO,
        "Up 13% [CEO, 00:00:10] [ceo, 00:00:10]\nNo figure [CFO, 00:01:00]",
        None,
    )
    expected = [(0, 2, 2, 2, True), (1, 3, 2, 1, False), (2, 0, 0, 0, False)]
    assert_rows_equal(
        memo_checks.verify_citations(
            memos_df, make_transcripts_df(spark, CALL_TRANSCRIPT)
        ),
        expected,
    )
    assert_rows_equal(
        memo_checks.verify_citations(
            memos(spark, MEMO, doc_id=None), make_transcripts_df(spark, CALL_TRANSCRIPT)
        ),
        [(0, 2, 0, 0, False)],
    )


def test_judge_reports_violations_and_model_verdict_takes_precedence(spark):
    memos_df = memos(
        spark, MEMO, MEMO.replace("Hold.", "Up 77%.").replace("Midpoint", "About")
    )
    valid, invalid = (
        memo_checks.judge_memos(memos_df, make_transcripts_df(spark, CALL_TRANSCRIPT))
        .orderBy("output_id")
        .collect()
    )
    assert (valid.passed, invalid.follows_guidelines, invalid.rests_on_transcript) == (
        True,
        False,
        False,
    )
    assert (invalid.missed_guidelines, invalid.unspoken_figures) == (
        ["midpoints_ok"],
        ["77"],
    )
    assert "never states: 77" in invalid.reasoning

    def fake_model(prompts):
        verdict = json.dumps(
            {
                "follows_guidelines": True,
                "rests_on_transcript": False,
                "reasoning": "Too rosy.",
            }
        )
        verdict = f"Here it is:\n```json\n{verdict}\n```"
        return [
            (
                "no idea"
                if "never states" in prompt or CALL_TRANSCRIPT not in prompt
                else verdict
            )
            for prompt in prompts
        ]

    verdicts_df = memo_checks.judge_memos(
        memos_df, make_transcripts_df(spark, CALL_TRANSCRIPT), fake_model
    )
    assert_rows_equal(
        verdicts_df.select("output_id", "passed", "reasoning"),
        [(0, False, "Too rosy."), (1, None, None)],
    )


def test_investment_view_reflects_management_sentiment(spark):
    positive_text, negative_text, _ = CALL_TRANSCRIPT.split("\n")
    views = (
        investment_views(
            make_transcripts_df(
                spark, CALL_TRANSCRIPT, positive_text, negative_text, None
            )
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [view.decision for view in views] == ["Hold", "Increase", "Decrease", "Hold"]
    assert views[0].risks == [
        'supply: "Supply is tight." [CFO, 00:01:00]',
        'pricing: "Pricing is under pressure." [CFO, 00:01:00]',
    ]
    assert views[0].catalysts == ['"We plan a launch." [CFO, 00:01:00]']
    assert (views[3].confidence, views[3].risks) == (0, [])


def test_negation_inverts_keyword_sentiment(spark):
    negated_positives = "[CEO, 00:00:10] We saw no growth. Margins have not improved. Orders weren't strong."
    negated_negatives = "[CEO, 00:00:10] There is no supply shortage. Sales were not weak but strong. We not only raised prices."
    negative_view, positive_view = (
        investment_views(
            make_transcripts_df(spark, negated_positives, negated_negatives)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (negative_view.decision, positive_view.decision, positive_view.risks) == (
        "Decrease",
        "Increase",
        [],
    )
    assert negative_view.risks == [
        f'other: "{sentence}" [CEO, 00:00:10]'
        for sentence in ("We saw no growth.", "Orders weren't strong.")
    ]


def test_model_generated_investment_view_is_validated(spark):
    def fake_model(prompts):
        valid_view = {
            "decision": "Hold",
            "confidence": 60,
            "rationale": "Mixed.",
            "catalysts": [],
            "risks": ["a", "b", "c"],
        }
        return [
            json.dumps(
                valid_view
                if CALL_TRANSCRIPT in prompt
                else {"decision": "Buy", "confidence": 140}
            )
            for prompt in prompts
        ]

    views_df = investment_views(
        make_transcripts_df(spark, CALL_TRANSCRIPT, ""), fake_model
    )
    assert rows(views_df, "decision", "confidence", "catalysts", "risks") == [
        ("Hold", 60, [], ["a", "b"]),
        (None,) * 4,
    ]
