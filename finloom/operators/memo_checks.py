"""Evaluate model-generated memos for formatting, citation accuracy and grounding in the transcript."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    inline_outer,
    isnull,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from finloom.functions.columns import non_null_array
from finloom.functions.formatting import fill
from finloom.functions.models import TextModel
from finloom.functions.text import (
    CITATION,
    figures,
    find_all,
    lines,
    null_to_empty,
    word_count,
)
from finloom.operators.expectations import expectation_report
from finloom.operators.joins import lookup_join
from finloom.operators.prompting import extract_columns_with_model
from finloom.operators.transcripts import extract_remarks

MAX_MEMO_WORDS = 800
MAX_SUMMARY_WORDS = 120
HEADING = r"## [1-6]\)"

# Formatting rules that every memo must satisfy.
GUIDELINES = {
    "length_ok": f"The memo has 1 to {MAX_MEMO_WORDS} words.",
    "summary_ok": f"The summary has 1 to {MAX_SUMMARY_WORDS} words.",
    "headers_ok": "The six numbered headings appear once each, in order.",
    "scorecard_ok": "The scorecard is a markdown table.",
    "citations_ok": "Every line with a figure in sections 3, 4 and 6 cites a remark.",
    "units_ok": "Every dollar amount says million, billion or per share.",
    "midpoints_ok": "The guidance section gives midpoints.",
    "flags_ok": "The flags are bullets.",
}
JUDGEMENT_COLUMNS = {
    "follows_guidelines": "boolean",
    "rests_on_transcript": "boolean",
    "reasoning": "string",
}
JUDGE_PROMPT = (
    "Judge the memo below. Reply with one JSON object: follows_guidelines and rests_on_transcript, both "
    "true or false, and reasoning.\n\nGuidelines: "
    + " ".join(GUIDELINES.values())
    + "\n\n"
    "Findings of the automatic checks: {}\n\nMemo:\n{}\n\nTranscript:\n{}"
)


def _section_pattern(number: int) -> str:
    return rf"(?msd)^## {number}\)[^\n]*+(.*?)(?=\n{HEADING}|\z)"


def check_guidelines(memos: DataFrame, citation_pattern: str = CITATION) -> DataFrame:
    """Check each memo against ``GUIDELINES``, returning a boolean per guideline and an overall ``passed`` flag.

    ``citation_pattern`` is the regex for a valid citation. By default, it matches citations of call remarks.
    """
    memo = null_to_empty(col("response"))
    sections = (
        regexp_extract(memo, _section_pattern(number), 1).alias(f"s{number}")
        for number in range(1, 7)
    )
    parsed_memos = memos.select("output_id", memo.alias("memo"), *sections)
    memo, flags = col("memo"), col("s6")
    uncited_figure_pattern = rf"(?md)^(?!.*(?:{citation_pattern})).*[0-9]"
    missing_unit_pattern = (
        r"\$[0-9][0-9,]*+(?:\.[0-9]++)?+(?! million| billion| per share)"
    )
    checks = {
        "length_ok": word_count(memo).between(1, MAX_MEMO_WORDS),
        "summary_ok": word_count(col("s1")).between(1, MAX_SUMMARY_WORDS),
        "headers_ok": array_join(find_all(memo, r"(?md)^## ([1-6])\)", 1), "")
        == "123456",
        "scorecard_ok": regexp_count("s2", lit(r"\n\|")) >= 3,
        "citations_ok": ~concat("s3", "s4", flags).rlike(uncited_figure_pattern),
        "units_ok": ~memo.rlike(missing_unit_pattern),
        "midpoints_ok": col("s5").rlike("(?i)midpoint"),
        "flags_ok": flags.rlike(r"\S") & ~flags.rlike(r"(?md)^(?!- ).*\S"),
    }
    check_results = parsed_memos.select(
        "output_id", *(checks[name].alias(name) for name in GUIDELINES)
    )
    return check_results.withColumn(
        "passed", reduce(operator.and_, map(col, GUIDELINES))
    )


def guideline_report(check_results: DataFrame) -> DataFrame:
    """Count the memos that pass and fail each guideline."""
    return expectation_report(check_results, {name: col(name) for name in GUIDELINES})


def verify_citations(memos: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each memo's citations, those found in its transcript, and those that support their line.

    A citation supports its line if the cited remarks contain every figure on that line.
    """
    join_keys = ["doc_id", "citation"]
    remark_figures = (
        extract_remarks(documents)
        .groupBy(*join_keys)
        .agg(
            array_distinct(flatten(collect_list(figures(col("remark"))))).alias(
                "spoken"
            )
        )
    )

    def extract_claims(line: Column) -> Column:
        return transform(
            find_all(line, CITATION),
            lambda citation: struct(
                citation.alias("citation"), figures(line).alias("claimed")
            ),
        )

    claims = memos.select(
        "output_id",
        "doc_id",
        inline_outer(flatten(transform(lines(col("response")), extract_claims))),
    )
    citation_counts = (
        lookup_join(claims, remark_figures, join_keys)
        .groupBy("output_id")
        .agg(
            count("citation").cast("int").alias("citations"),
            count("spoken").cast("int").alias("found_citations"),
            count_if(array_size(array_except("claimed", "spoken")) == 0)
            .cast("int")
            .alias("supported_citations"),
        )
    )
    num_citations = col("citations")
    return citation_counts.withColumn(
        "grounded", (num_citations > 0) & (col("supported_citations") == num_citations)
    )


def _find_unsupported_figures(memos: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each memo's figures that are missing from its transcript. Guidance is skipped, as it is derived."""
    body = regexp_replace("response", rf"{_section_pattern(5)}|^{HEADING}", "")
    memo_figures = memos.select(
        "output_id", "doc_id", explode(array_distinct(figures(body))).alias("figure")
    )
    cited_documents = documents.join(
        memos.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    transcript_figures = cited_documents.select(
        "doc_id", explode(array_distinct(figures(col("text")))).alias("figure")
    )
    joined = lookup_join(
        memo_figures,
        transcript_figures.withColumn("spoken", lit(True)),
        ["doc_id", "figure"],
    )
    unmatched = joined.where(isnull("spoken"))
    return unmatched.groupBy("output_id").agg(
        sort_array(collect_list("figure")).alias("unspoken_figures")
    )


def _judge_by_rules(memos: DataFrame, documents: DataFrame) -> DataFrame:
    check_results = (
        check_guidelines(memos)
        .join(verify_citations(memos, documents), "output_id")
        .join(_find_unsupported_figures(memos, documents), "output_id", "left")
    )
    num_citations, num_found, num_supported = map(
        col, ("citations", "found_citations", "supported_citations")
    )
    is_fully_grounded = col("grounded") & isnull("unspoken_figures")
    reasoning = concat_ws(
        " ",
        when(col("passed"), "Every guideline is followed."),
        *(
            when(~col(name), f"Not met: {description}")
            for name, description in GUIDELINES.items()
        ),
        when(num_citations == 0, "The memo cites nothing."),
        when(
            num_found < num_citations,
            fill(
                "Citations that are not in the transcript: {} of {}.",
                num_citations - num_found,
                num_citations,
            ),
        ),
        when(
            num_supported < num_found,
            fill(
                "Cited remarks that lack the figures claimed: {}.",
                num_found - num_supported,
            ),
        ),
        fill(
            "Figures that the transcript never states: {}.",
            array_join("unspoken_figures", ", "),
        ),
        when(is_fully_grounded, "Every citation and figure is in the transcript."),
    )
    return check_results.select(
        "output_id",
        col("passed").alias("follows_guidelines"),
        is_fully_grounded.alias("rests_on_transcript"),
        non_null_array(*(when(~col(name), name) for name in GUIDELINES)).alias(
            "missed_guidelines"
        ),
        "citations",
        "supported_citations",
        coalesce("unspoken_figures", array()).alias("unspoken_figures"),
        reasoning.alias("reasoning"),
    )


def judge_memos(
    memos: DataFrame, documents: DataFrame, model: TextModel | None = None
) -> DataFrame:
    """Evaluate whether each memo follows every guideline and is grounded in its transcript, with ``reasoning``.

    Rule-based checks cover formatting, citations and figures, but not meaning. If given, ``model`` receives their
    results with the memo and transcript, and its verdict overrides theirs. An unparseable verdict is null.
    """
    results = _judge_by_rules(memos, documents)
    if model is not None:
        transcripts = documents.select("doc_id", "text")
        prompt_inputs = lookup_join(
            memos.select("output_id", "doc_id", "response"), transcripts, ["doc_id"]
        )
        prompt = fill(
            JUDGE_PROMPT,
            col("reasoning"),
            null_to_empty(col("response")),
            null_to_empty(col("text")),
        )
        verdicts = extract_columns_with_model(
            results.join(prompt_inputs, "output_id"), prompt, model, JUDGEMENT_COLUMNS
        )
        results = verdicts.select(results.columns)
    return results.withColumns(
        {
            "passed": col("follows_guidelines") & col("rests_on_transcript"),
            "method": lit("rules" if model is None else "model"),
        }
    )
