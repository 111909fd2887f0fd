"""Build a six-section analyst memo for each earnings call from its remarks and its quarter's ``memo_lines``.

A memo includes all lines and full quotations if they fit the 800-word limit. Otherwise, quotations are
truncated and a section's trailing lines are replaced with an overflow line that reports how many were omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    nullif,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from finloom.functions.columns import bind_once, evaluate_once
from finloom.functions.formatting import fill, plain_decimal
from finloom.functions.text import (
    CITATION,
    contains_any,
    null_to_empty,
    split_sentences,
    terms,
    word_count,
    words,
)
from finloom.operators.facts import QUARTER
from finloom.operators.joins import lookup_join
from finloom.operators.memo_checks import MAX_MEMO_WORDS, MAX_SUMMARY_WORDS
from finloom.operators.memo_lines import (
    LINE_ITEMS,
    METRIC_LABELS,
    collapse_whitespace,
    format_with_nulls,
)
from finloom.operators.ordering import top_per_key
from finloom.operators.transcripts import THEMES, transcript_themes
from finloom.session import run_concurrently

THEME_LABELS = {
    "growth": "Growth",
    "headwinds": "Headwinds",
    "cost_capex": "Cost and capex",
    "capital_allocation": "Capital allocation",
}
COUNTS = {"beats": "Beat", "misses": "Miss", "green_flags": "green", "red_flags": "red"}
# Segment and guidance lines exceed ten words each, so this is an upper bound on how many fit in a memo.
MAX_SECTION_LINES = MAX_MEMO_WORDS // 10
OVERFLOW_LINE_WORDS = 12

SUMMARY_TEMPLATE = """\
## 1) Executive Summary
{}, fiscal year {}, quarter {}. Revenue: {}. Diluted EPS: {}. Ahead of consensus: {}. Behind consensus: {}. \
Money is in USD millions, EPS per share and margins in percent.{}"""
# The other five sections, in their required order.
BODY_TEMPLATE = """

## 2) Scorecard vs. Consensus{}
| Metric | Reported | Consensus | Beat/Miss | YoY % | QoQ % |
|---|---|---|---|---|---|
{}

## 3) Segment Trends
{}{}

## 4) Commentary by Theme
{}

## 5) Guidance for Next Quarter
{}

## 6) Red and Green Flags
{}"""


def _limit_section_lines(lines: DataFrame) -> DataFrame:
    """Keep the top ``MAX_SECTION_LINES`` lines per section. Only quarters over that limit are shuffled for ranking."""
    oversized_quarters = (
        lines.groupBy(*QUARTER).count().where(col("count") > MAX_SECTION_LINES)
    )
    joined = lookup_join(lines, oversized_quarters, QUARTER)
    within_limit = joined.where(isnull("count"))
    over_limit = joined.where(isnotnull("count"))
    top_lines = top_per_key(
        over_limit,
        [*QUARTER, "section"],
        ["rank", "name", "text"],
        MAX_SECTION_LINES,
        "place",
    )
    return within_limit.select(*lines.columns).union(top_lines.select(*lines.columns))


def _quarter_sections(lines: DataFrame, include_sources: bool) -> DataFrame:
    """Aggregate to one row per quarter, with totals over all lines and text capped at the section line limit."""
    section, mark = col("section"), col("mark")
    text = concat_ws(
        " ",
        "text",
        when(lit(include_sources) & (section != "scorecard"), col("source")),
    )

    def collect_sorted(condition: Column, value: Column = text) -> Column:
        return sort_array(
            collect_list(
                when(condition, struct("rank", "name", value.alias("text"), "amount"))
            )
        )

    def concat_sorted(
        condition: Column, value: Column = text, separator: str = "\n"
    ) -> Column:
        return nullif(
            array_join(collect_sorted(condition, value)["text"], separator), lit("")
        )

    totals = lines.groupBy(*QUARTER).agg(
        *(count_if(mark == value).alias(name) for name, value in COUNTS.items()),
        *(
            count_if(section == name).alias(f"{name}_count")
            for name in ("segments", "guidance")
        ),
        F.sum("amount").alias("segments_amount"),
    )
    # Repartition first: partially aggregated lists would be larger to shuffle than the raw lines.
    section_texts = (
        _limit_section_lines(lines)
        .repartition(*QUARTER)
        .groupBy(*QUARTER)
        .agg(
            *(
                collect_sorted(section == name).alias(name)
                for name in ("segments", "guidance")
            ),
            *(
                concat_sorted(section == name).alias(name)
                for name in ("scorecard", "economics", "flags")
            ),
            *(
                concat_sorted(mark == COUNTS[name], col("name"), ", ").alias(
                    f"{name}_named"
                )
                for name in ("beats", "misses")
            ),
            *(
                F.max(
                    when(col("name") == METRIC_LABELS[metric], col("headline"))
                ).alias(metric)
                for metric in ("revenue", "eps_diluted")
            ),
        )
    )
    return totals.join(section_texts, QUARTER)


def _commentary(calls: DataFrame) -> DataFrame:
    """Select one cited sentence per call and theme, preferring management's first remark over an analyst's."""
    citation = col("citation")
    is_long_citation = word_count(citation) > OVERFLOW_LINE_WORDS
    sort_key = struct(
        is_long_citation, citation.rlike("(?i)analyst"), "line_no", "citation", "remark"
    )
    top_remarks = (
        transcript_themes(calls)
        .groupBy("doc_id")
        .agg(
            count("*").alias("themed_remarks"),
            *(
                F.min(when(col("theme") == theme, sort_key)).alias(theme)
                for theme in THEMES
            ),
        )
    )

    def format_bullet(theme: str) -> Column:
        matching_sentences = F.filter(
            split_sentences(col(theme)["remark"]),
            lambda sentence: contains_any(terms(sentence), THEMES[theme]),
        )
        # Replace square brackets in the quotation so they are not parsed as memo citations.
        quotation = translate(
            collapse_whitespace(get(matching_sentences, 0)), "[]", "()"
        )
        return format_with_nulls(
            f"- {THEME_LABELS[theme]}: {{}}",
            fill('"{}" {}', quotation, col(theme)["citation"]),
        )

    return top_remarks.select(
        "doc_id",
        "themed_remarks",
        array(*map(format_bullet, THEMES)).alias("quotations"),
    )


def _total_word_count(texts: Column) -> Column:
    return word_count(null_to_empty(array_join(texts, " ")))


def _first_words(text: Column, max_words: Column) -> Column:
    return array_join(
        F.slice(words(text), 1, greatest(max_words.cast("int"), lit(0))), " "
    )


def _truncate_quotations(quotations: Column, word_budget: Column) -> Column:
    """Join cited quotation lines. If they exceed ``word_budget``, cap each at an equal share, keeping its citation."""

    def truncate_all(max_words: Column) -> Column:
        def truncate_line(line: Column) -> Column:
            citation = regexp_extract(line, rf"{CITATION}\z", 0)
            truncated = concat(
                _first_words(line, max_words - word_count(citation)),
                lit('…" '),
                citation,
            )
            return when(word_count(line) > max_words, truncated).otherwise(line)

        return array_join(transform(quotations, truncate_line), "\n")

    return bind_once(
        when(
            _total_word_count(quotations) > word_budget,
            floor(try_divide(word_budget, size(quotations))),
        ),
        truncate_all,
    )


def _truncate_lines(section: str, word_budget: Column, source: Column) -> Column:
    """Join the leading lines of a section that fit ``word_budget``, summarizing any others in an overflow line."""
    lines = col(section)
    line_count = col(f"{section}_count")

    def consume_budget(acc: Column, line: Column) -> Column:
        remaining_words = acc["left"] - word_count(line["text"])
        return struct(
            remaining_words.alias("left"),
            (acc["lines"] + (remaining_words >= 0).cast("int")).alias("lines"),
        )

    def append_overflow_line(included_lines: Column) -> Column:
        overflow_line = fill(
            "- {} more in the detail table", line_count - size(included_lines)
        )
        if section == "segments":
            omitted_revenue = aggregate(
                included_lines,
                col("segments_amount").cast("double"),
                lambda acc, line: acc - line["amount"],
            )
            overflow_line = format_with_nulls(
                "{}, with revenue {}{}",
                overflow_line,
                plain_decimal(omitted_revenue),
                source,
            )
        return concat_ws("\n", included_lines["text"], overflow_line)

    initial_acc = struct(
        (word_budget - OVERFLOW_LINE_WORDS).cast("int").alias("left"),
        lit(0).alias("lines"),
    )
    lines_within_budget = F.slice(
        lines, 1, aggregate(lines, initial_acc, consume_budget)["lines"]
    )
    needs_truncation = (line_count > size(lines)) | (
        _total_word_count(lines["text"]) > word_budget
    )
    return when(
        needs_truncation, bind_once(lines_within_budget, append_overflow_line)
    ).when(line_count > 0, array_join(lines["text"], "\n"))


def _summary(source: Column, include_view: bool) -> Column:
    """Build the executive summary, truncating the ticker and the view's quotations to the remaining word budget."""

    def format_intro(ticker: Column) -> Column:
        beats_and_misses = (
            coalesce(f"{name}_named", lit("none")) for name in ("beats", "misses")
        )
        text = format_with_nulls(
            SUMMARY_TEMPLATE,
            ticker,
            *map(col, [*QUARTER[1:], "revenue", "eps_diluted"]),
            *beats_and_misses,
            source,
        )
        decision_line = format_with_nulls(
            "\n- Decision: {}, with confidence {}%", col("decision"), col("confidence")
        )
        return concat(text, decision_line) if include_view else text

    text = format_intro(
        _first_words(
            col("ticker"), MAX_SUMMARY_WORDS - word_count(format_intro(lit("")))
        )
    )
    if not include_view:
        return text

    def format_bullets(prefix: str, quotations: Column) -> Column:
        return transform(
            coalesce(quotations, array()),
            lambda line: concat(lit(prefix), collapse_whitespace(line)),
        )

    view_bullets = concat(
        format_bullets("- Catalyst: ", col("catalysts")),
        format_bullets("- Risk, ", col("risks")),
    )
    return bind_once(
        text,
        lambda intro: concat_ws(
            "\n",
            intro,
            when(
                size(view_bullets) > 0,
                _truncate_quotations(
                    view_bullets, MAX_SUMMARY_WORDS - word_count(intro)
                ),
            ),
        ),
    )


def _memo_column_exprs(include_view: bool) -> dict[str, Column]:
    """Return the column expressions that build ``memo``, in order; each may reference earlier columns."""
    quotations = coalesce(
        "quotations", lit([f"- {label}: null" for label in THEME_LABELS.values()])
    )
    source = null_to_empty(
        when(
            lit(include_view),
            fill(" [facts {} Q{}]", col("fiscal_year"), col("fiscal_quarter")),
        )
    )
    if include_view:
        rationale_lines = F.filter(
            split(null_to_empty(col("rationale")), "\n"),
            lambda line: line.rlike(CITATION),
        )
        quotations = concat(
            quotations,
            transform(
                rationale_lines, lambda line: fill("- {}", collapse_whitespace(line))
            ),
        )

    def format_body(segments: Column, commentary: Column, guidance: Column) -> Column:
        blank_scorecard = "\n".join(
            f"| {label} | null | NA | NA | null | null |"
            for label in LINE_ITEMS.values()
        )
        scorecard = coalesce("scorecard", lit(blank_scorecard))
        flags = coalesce("flags", lit("- No flag was raised"))
        return format_with_nulls(
            BODY_TEMPLATE,
            source,
            scorecard,
            segments,
            null_to_empty(fill("\n{}", col("economics"))),
            commentary,
            guidance,
            flags,
        )

    # Each truncatable section gets the word budget that later sections do not need, and at least an equal share.
    word_budget = col("free_words")
    segment_words = _total_word_count(col("segments.text"))
    quotations_budget = greatest(
        word_budget - segment_words - _total_word_count(col("guidance.text")),
        floor(word_budget / 3),
    )
    remaining_budget = word_budget - word_count(col("commentary"))
    guidance = _truncate_lines(
        "guidance",
        greatest(remaining_budget - segment_words, floor(remaining_budget / 2)),
        source,
    )
    segments = _truncate_lines(
        "segments", remaining_budget - word_count(col("outlook")), source
    )
    default_segments = lit("- Segment revenue: null")
    default_guidance = lit("- Guidance midpoint: null")
    return {
        "summary": _summary(source, include_view),
        "free_words": MAX_MEMO_WORDS
        - word_count(
            concat("summary", format_body(default_segments, lit(""), default_guidance))
        ),
        "commentary": _truncate_quotations(quotations, quotations_budget),
        "outlook": coalesce(guidance, default_guidance),
        "memo": concat(
            "summary",
            format_body(
                coalesce(segments, default_segments), col("commentary"), col("outlook")
            ),
        ),
    }


def build_memos(
    calls: DataFrame, lines: DataFrame, views: DataFrame | None = None
) -> DataFrame:
    """Build a markdown ``memo`` for each call, with counts of beats, misses, flags and themed remarks.

    ``lines`` is the stored output of ``memo_lines``. If ``views`` (the output of ``investment_views``) is given,
    each memo also includes the decision, rationale, catalysts and risks, and cites the source of every figure.
    """
    include_view = views is not None
    builders = [
        lambda: lookup_join(
            calls.select("doc_id", *QUARTER),
            _quarter_sections(lines, include_view),
            QUARTER,
        ),
        lambda: _commentary(calls),
        lambda: _memo_column_exprs(include_view),
    ]
    memos, commentary, column_exprs = run_concurrently(calls.sparkSession, builders)
    memos = memos.join(commentary, "doc_id", "left")
    if include_view:
        memos = memos.join(views.drop(*QUARTER), "doc_id", "left")
    for name, expr in column_exprs.items():
        memos = memos.withColumn(name, evaluate_once(expr))
    count_columns = [*COUNTS, "themed_remarks"]
    return memos.select(
        "doc_id", *["decision"] * include_view, *count_columns, "memo"
    ).fillna(0, count_columns)
