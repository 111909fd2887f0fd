"""Prose answers to research questions, with a citation for every statement.

Each company's figures are formatted as statements once per topic and period. A question's terms are
then used to select from those statements and from sentences in the company's latest documents.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    arrays_overlap,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    date_sub,
    explode,
    explode_outer,
    first,
    flatten,
    forall,
    format_number,
    inline,
    inline_outer,
    isnotnull,
    lead,
    left,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    trunc,
    unix_date,
    when,
    year,
)

from finloom.functions.columns import non_null_array, string_array
from finloom.functions.formatting import fill, percent
from finloom.functions.models import TextModel, generate
from finloom.functions.numbers import growth_rate
from finloom.functions.text import CITATION, null_to_empty, term_set
from finloom.operators.filings import AMENDMENT_ORDER, company_filings
from finloom.operators.joins import lookup_join
from finloom.operators.price_history import in_past_months, resolve_as_of_date
from finloom.operators.requests import (
    ANY_TIME,
    FILING_TOPICS,
    PAST_MONTHS,
    TOPICS,
    parse_requests,
)
from finloom.operators.retrieval import (
    PASSAGE_KEY,
    company_hits,
    count_passage_terms,
    count_question_terms,
    current_passages,
)
from finloom.operators.versions import dedup_by_key
from finloom.session import materialize, materialize_all, get_shuffle_partitions

SEARCH_KEY = ["search", "ticker"]
# Passages have no line breaks, so split after sentence-ending punctuation, or before a bullet or speaker label.
STATEMENT_END = rf"(?<=[.!?])\s+|\s+(?=- )|\s*{CITATION}\s*"

OUT_OF_SCOPE_MESSAGE = "I can only answer questions about the covered companies, and this one names none of them."
REWRITE_PROMPT = (
    "Answer the question from the evidence alone, keeping each bracketed source beside what it supports. "
    "If the evidence does not settle the question, say so.\n\nQuestion: {}\n\nEvidence:\n{}"
)


def _build_statement(
    topic: str, value: Column, text: Column, source: str, change: Column | None = None
) -> Column:
    return struct(
        lit(topic).alias("topic"),
        value.cast("double").alias("value"),
        lit(change).cast("double").alias("change"),
        concat(lit(f"{TOPICS[topic][0]}: "), text).alias("text"),
        lit(source).alias("source"),
    )


def _period_labels(day: Column, as_of_date: Column) -> Column:
    """Return the labels of all periods that contain ``day``."""
    trailing = [
        when(in_past_months(as_of_date, months), f"the past {months} months")
        for months in PAST_MONTHS
    ]
    previous = [
        when(
            trunc(day, unit) == trunc(date_sub(trunc(as_of_date, unit), 1), unit),
            f"the previous {unit}",
        )
        for unit in ("week", "month", "year")
    ]
    return non_null_array(lit(ANY_TIME), year(day).cast("string"), *trailing, *previous)


def _price_statements(prices: DataFrame, as_of_date: Column) -> DataFrame:
    close, day = col("price_close"), col("date")
    calendar = (
        prices.select(day)
        .dropna()
        .distinct()
        .withColumn("periods", _period_labels(day, as_of_date))
    )
    period_stats = (
        lookup_join(prices, calendar, ["date"], "inner")
        .withColumn("period", explode("periods"))
        .groupBy(col("company_name").alias("ticker"), "period")
        .agg(
            F.max(struct(close, -unix_date(day), day)).alias("peak"),
            F.max(when(close.isNotNull(), struct(day, close))).alias("last"),
            avg(close).alias("mean"),
            F.sum("volume").alias("volume"),
            fill("from {} to {}", F.min(day), F.max(day)).alias("span"),
        )
    )

    def build_price_statement(topic: str, value: str, date_text: Column) -> Column:
        text = fill("${} {} [prices].", format_number(value, 2), date_text)
        return _build_statement(topic, col(value), text, "prices")

    volume_text = fill(
        "{} shares {} [prices].", format_number("volume", 0), col("span")
    )
    statements = array(
        build_price_statement(
            "highest_close", "peak.price_close", fill("on {}", col("peak.date"))
        ),
        build_price_statement("average_close", "mean", col("span")),
        build_price_statement(
            "last_close", "last.price_close", fill("on {}", col("last.date"))
        ),
        _build_statement("volume", col("volume"), volume_text, "prices"),
    )
    return period_stats.select("ticker", "period", inline(statements))


def _filing_statements(
    filings: DataFrame, companies: DataFrame, as_of_date: Column
) -> DataFrame:
    year_window = Window.partitionBy("ticker").orderBy(
        col("fiscal_year").cast("bigint")
    )

    def build_filing_statement(topic: str) -> Column:
        value = col(topic)
        is_count = topic == "total_employees"
        amount = (
            format_number(value, 0)
            if is_count
            else fill("{} million USD", format_number(value, 2))
        )
        yoy_growth = growth_rate(
            value, first(value).over(year_window.rangeBetween(-1, -1))
        )
        growth_text = null_to_empty(
            fill(", {} on the year before", percent(100 * yoy_growth))
        )
        text = fill(
            "{} in fiscal {}{} [filing {}].",
            amount,
            col("fiscal_year"),
            growth_text,
            col("filing_id"),
        )
        return _build_statement(topic, value, text, "filings", yoy_growth)

    valid_filings = company_filings(filings, companies, *FILING_TOPICS).where(
        col("fiscal_year") > 0
    )
    periods = non_null_array(
        col("fiscal_year").cast("string"),
        when(lead("fiscal_year").over(year_window).isNull(), ANY_TIME),
        when(col("fiscal_year") == year(as_of_date) - 1, "the previous year"),
    )
    return (
        dedup_by_key(valid_filings, ["ticker", "fiscal_year"], AMENDMENT_ORDER)
        .withColumns(
            {
                "periods": periods,
                "all": array(*map(build_filing_statement, FILING_TOPICS)),
            }
        )
        .withColumn("period", explode("periods"))
        .select("ticker", "period", inline("all"))
    )


def figure_statements(
    prices: DataFrame,
    filings: DataFrame,
    companies: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Build a cited sentence per ticker, period and topic with data. ``as_of`` defaults to the latest price date."""
    as_of_date = resolve_as_of_date(prices, as_of)
    statements = _price_statements(prices, as_of_date).unionByName(
        _filing_statements(filings, companies, as_of_date)
    )
    return statements.dropna(subset="text")


def _requested_figures(requests: DataFrame, statements: DataFrame) -> DataFrame:
    unparsed_period = col("unread_period")
    period = col("period")
    requested = (
        requests.dropna(subset="ticker")
        .withColumn("topic", explode("topics"))
        .withColumn(
            "period", explode_outer(when(unparsed_period.isNull(), col("periods")))
        )
        .groupBy("question_id", "ticker", "topic", "period", "unread_period")
        .agg(bool_or("by_growth").alias("by_growth"))
    )
    name = map_from_arrays(
        string_array(TOPICS), string_array(name for name, _ in TOPICS.values())
    )[col("topic")]
    label = concat_ws(" in ", name, nullif(period, lit(ANY_TIME)))
    text = coalesce(
        "text",
        fill('{}: the period "{}" could not be read.', name, unparsed_period),
        fill("{}: not on record.", label),
    )
    figures = lookup_join(
        materialize(requested), statements, ["ticker", "period", "topic"]
    )
    return materialize(figures.withColumns({"label": label, "text": text}))


def _rankings(figures: DataFrame) -> DataFrame:
    """Rank companies by the requested metric for each figure reported for more than one company."""
    metric = when(col("by_growth"), col("change")).otherwise(col("value"))
    sorted_tickers = sort_array(collect_list(struct(-metric, "ticker")))["ticker"]
    with_metric = figures.where(metric.isNotNull())
    ranked = with_metric.groupBy("question_id", "label", "by_growth").agg(
        sorted_tickers.alias("order")
    )
    order_label = when(col("by_growth"), "fastest growth").otherwise("highest")
    text = fill(
        "{}, {} first: {}.", col("label"), order_label, array_join("order", ", ")
    )
    return ranked.where(size("order") > 1).select("question_id", text.alias("text"))


def _top_statements(searches: DataFrame, passages: DataFrame) -> DataFrame:
    """For each ``search`` and ticker, select the ``statements`` in its top passages that match the most subject terms.

    A statement's terms include those of its section heading, and must overlap the focus terms if there are
    any. When a specific number of statements is requested, bullets win ties.
    """
    subjects = searches.select(
        col("search").alias("question_id"), array_join("subject", " ").alias("question")
    )
    query_terms, passage_terms = materialize_all(
        count_question_terms(subjects.distinct()),
        count_passage_terms(passages, with_heading=True),
    )
    mentions = searches.select(col("search").alias("question_id"), "ticker", "source")
    hits = company_hits(
        query_terms, mentions, passage_terms, min_score=0.0, per_company=True
    )
    hits = hits.withColumnRenamed("question_id", "search").repartition(
        get_shuffle_partitions(hits.sparkSession), *SEARCH_KEY
    )

    def singularize(words: Column) -> Column:
        return transform(
            words,
            lambda word: left(word, length(word) - word.endswith("s").cast("int")),
        )

    def with_terms(text: Column, position: Column) -> Column:
        terms = singularize(term_set(concat_ws(" ", "section", text)))
        return struct(
            position.alias("at"), text.alias("statement"), terms.alias("said")
        )

    parts = transform(split("chunk_text", STATEMENT_END), with_terms).alias("parts")
    hits = hits.join(
        searches.withColumns(
            {name: singularize(col(name)) for name in ("subject", "focus")}
        ),
        SEARCH_KEY,
    )
    statement = col("statement")
    overlap = col("shared")
    top_count = col("top_count")
    rank_window = Window.partitionBy(*SEARCH_KEY).orderBy(
        -overlap, ~statement.startswith("- "), *PASSAGE_KEY, "at"
    )
    matches = (
        lookup_join(
            materialize(hits),
            passages.select(*PASSAGE_KEY, "chunk_text", parts),
            PASSAGE_KEY,
            "inner",
        )
        .select("*", inline("parts"))
        .withColumn("shared", size(array_intersect("said", "subject")))
        .where((overlap > 0) & (statement != ""))
        .where(arrays_overlap("said", "focus") | ~arrays_overlap("subject", "focus"))
        .withColumns(
            {
                "place": row_number().over(rank_window),
                "most": first(overlap).over(rank_window),
            }
        )
        .where(top_count.isNotNull() | (overlap == col("most")))
    )
    citation = concat_ws(":", *PASSAGE_KEY).alias("citation")
    quote = regexp_replace(statement, r"\A- ", "").alias("wording")
    text = fill(
        '"{}" [{}]',
        quote,
        concat_ws(", ", fill("{} {}", col("doc_type"), citation), "section"),
    )
    entry = struct(
        "place", quote, text.alias("text"), citation, col("chunk_text").alias("passage")
    )
    grouped = matches.groupBy(*SEARCH_KEY, "top_count").agg(
        sort_array(collect_list(entry)).alias("all")
    )

    def is_not_duplicate(item: Column) -> Column:
        """Reject the repeated statements and statement fragments that overlapping passages produce."""
        containing = F.filter(
            "all", lambda other: other["wording"].contains(item["wording"])
        )
        return forall(
            containing,
            lambda other: (other["wording"] == item["wording"])
            & (other["place"] >= item["place"]),
        )

    selected = F.slice(
        F.filter("all", is_not_duplicate), 1, coalesce(top_count, size("all"))
    )
    return grouped.select(*SEARCH_KEY, selected.alias("statements"))


def _retrieve_quotations(requests: DataFrame, passages: DataFrame) -> DataFrame:
    """Retrieve each request's quotations, or a null-text row if a source has none. Identical searches run once."""
    search_requests = (
        requests.where(isnotnull("ticker") & (size("subject") > 0))
        .withColumn("source", explode_outer("sources"))
        .withColumn(
            "search", md5(to_json(struct("subject", "focus", "source", "top_count")))
        )
    )
    searches = materialize(
        search_requests.select(
            *SEARCH_KEY, "subject", "focus", "source", "top_count"
        ).distinct()
    )
    quotations = lookup_join(
        search_requests, _top_statements(searches, passages), SEARCH_KEY
    )
    return quotations.select(
        "question_id", "ticker", "part_no", inline_outer("statements")
    ).withColumns(
        {"searched": lit(True), "source": when(isnotnull("citation"), "documents")}
    )


def _compose_answers(parts: DataFrame) -> DataFrame:
    """Build one answer per question: a paragraph per company (figures before quotations), then any rankings."""
    ticker = col("ticker")
    ordered_texts = array_distinct(
        sort_array(collect_list(struct("part_no", "place", "text")))["text"]
    )
    no_match_message = when(
        (count("searched") > 0) & (count("citation") == 0),
        "Its latest documents do not address this.",
    )
    array_columns = {
        "citations": "citation",
        "sources": "source",
        "passages": "passage",
    }
    paragraphs = parts.groupBy("question_id", "ticker").agg(
        concat_ws(" ", fill("{}.", ticker), ordered_texts, no_match_message).alias(
            "text"
        ),
        *(collect_set(column).alias(name) for name, column in array_columns.items()),
    )
    texts = sort_array(collect_list(struct(ticker.isNull(), ticker, "text")))["text"]
    answers = paragraphs.groupBy("question_id").agg(
        sort_array(collect_list(ticker)).alias("tickers"),
        array_join(texts, "\n\n").alias("answer"),
        *(
            sort_array(array_distinct(flatten(collect_list(name)))).alias(name)
            for name in array_columns
        ),
    )
    out_of_scope = size("tickers") == 0
    status = (
        when(out_of_scope, "declined")
        .when(size("sources") == 0, "not_found")
        .otherwise("answered")
    )
    return answers.withColumns(
        {
            "answer": when(out_of_scope, OUT_OF_SCOPE_MESSAGE).otherwise(col("answer")),
            "status": status,
        }
    )


def _rewrite_with_model(
    answers: DataFrame, questions: DataFrame, model: TextModel
) -> DataFrame:
    has_evidence = col("status") == "answered"
    answered = answers.where(has_evidence).join(
        questions.select("question_id", "question"), "question_id"
    )
    response = generate(fill(REWRITE_PROMPT, col("question"), col("answer")), model)
    return answers.where(~has_evidence).unionByName(
        answered.withColumn("answer", coalesce(response, "answer")).drop("question")
    )


def extract_claims(answer: Column) -> Column:
    """Strip the bracketed citations and each paragraph's leading ticker from an answer."""
    return regexp_replace(answer, r"(?m)^\S+\. | \[[^\]]*\]", "")


def build_cited_answers(
    questions: DataFrame,
    companies: DataFrame,
    statements: DataFrame,
    documents: DataFrame,
    model: TextModel | None = None,
) -> DataFrame:
    """Build an ``answer`` per question from ``figure_statements`` and quotations, with its evidence in ``passages``.

    ``status`` is ``answered``, ``not_found`` or ``declined``. The answer lists the evidence without drawing a
    conclusion, unless a ``model`` is given to rewrite it. Questions without evidence are never sent to the model.
    """
    requests, passages = materialize_all(
        parse_requests(questions, companies), current_passages(documents)
    )
    figures = _requested_figures(requests, statements)
    parts = requests.select("question_id", "ticker")
    for part in (
        figures.withColumn("passage", when(isnotnull("source"), col("text"))),
        _rankings(figures),
        _retrieve_quotations(requests, passages),
    ):
        parts = parts.unionByName(part, allowMissingColumns=True)
    answers = _compose_answers(parts)
    return (
        answers
        if model is None
        else _rewrite_with_model(materialize(answers), questions, model)
    )
