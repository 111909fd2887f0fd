"""Parse each part of a research question into requested metrics, time periods and document search terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    flatten,
    lit,
    nullifzero,
    posexplode,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    replace,
    size,
    sort_array,
    split,
    when,
)

from finloom.functions.columns import (
    bind_once,
    evaluate_once,
    non_null_array,
    string_array,
)
from finloom.functions.text import find_all, null_to_empty, terms
from finloom.operators.joins import lookup_join
from finloom.operators.questions import (
    DOCUMENT_TERMS,
    SOURCE_PHRASES,
    named_companies,
    named_sources,
    says,
)
from finloom.session import materialize, get_shuffle_partitions

PRICE_WORDS = "close|closing|prices?|stock|shares?"
# Maps each topic to (display label, regex matching a request for it).
PRICE_TOPICS = {
    "highest_close": (
        "Highest close",
        rf"(?:highest|max|maximum|peak)(?: \w+)? (?:{PRICE_WORDS})",
    ),
    "average_close": ("Average close", rf"(?:average|mean)(?: \w+)? (?:{PRICE_WORDS})"),
    "last_close": ("Last close", "close|finish|prices?"),
    "volume": ("Trading volume", "traded|volume"),
}
FILING_TOPICS = {
    "total_revenue": ("Total revenue", "metrics|revenues?|sales"),
    "net_income": ("Net income", "income|metrics|profits?"),
    "total_assets": ("Total assets", "assets"),
    "long_term_debt": ("Long-term debt", "debt|metrics"),
    "cash_and_cash_equivalents": ("Cash", "cash(?! flow)"),
    "r_and_d_expense": ("Research and development", "research|r (?:and )?d"),
    "total_employees": ("Employees", "employs?|employees|headcount"),
}
TOPICS = PRICE_TOPICS | FILING_TOPICS
ANY_TOPIC = "|".join(pattern for _, pattern in TOPICS.values())
GROWTH = "grew|grow|growing|grown|growth"

# Default when a question specifies no period: all dates for prices, and the latest filing for filing metrics.
ANY_TIME = ""
PAST_MONTHS = {3: "three", 6: "six", 12: "twelve", 24: "twenty four"}
RELATIVE_PERIODS = {
    **{
        f"the past {n} months": f"(?:past|last|trailing) (?:{n}|{word}) months"
        for n, word in PAST_MONTHS.items()
    },
    **{
        f"the previous {unit}": f"(?:last|previous|prior) {unit}"
        for unit in ("week", "month", "year")
    },
}
RELATIVE_PERIODS["the past 12 months"] += "|past year"
YEAR = "(?:fy)?((?:19|20)[0-9]{2})"
# Unsupported time expressions. Reported in `unread_period`, since defaulting to all time would give a wrong answer.
OTHER_PERIOD = (
    r"(?:past|last|next|previous|prior|this|first|second|third|fourth)(?: \w+)? (?:day|week|month|quarter|half|year)s?"
    r"|(?:since|before|after|until|between) \w+|\w+ \w+ ago|q[1-4]|today|yesterday|ytd|year to date|on the day"
    r"|january|february|march|april|in may|june|july|august|september|october|november|december"
)

# Common question words that carry no signal for passage retrieval.
QUESTION_STOP_WORDS = """
    a about according and are around as at based be by can company compare could describe did disclose disclosed
    do does during each explain for from give had has have how i in is it its last latest list management many me
    most much of on or our rank recent regarding s say should summarize take tell than that the their they this
    to top was we were what when where which who why will with would you
""".split()
# Query expansion: maps patterns in a question to the equivalent terms used in documents.
RELATED_TERMS = {
    "guidance": ("expect", "expects", "forecast", "outlook"),
    "risks?|concern(?:s|ed)?|worr(?:y|ies|ied)": ("risk", "risks"),
    "priorit(?:y|ies)|strateg(?:y|ic)": (
        "priorities",
        "priority",
        "strategic",
        "strategy",
    ),
    "reported|results": ("revenue", "revenues"),
}
COUNT_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)
TOP_COUNT = rf"top ([0-9]+|{'|'.join(COUNT_WORDS)})"
# A part ends at a question mark, a semicolon, ", and" before a new question, or a full stop after a lower-case word.
PART_END = r"(?<=[?;])|(?i:, and (?=wh|how|ha[sv]|did|do|is|are))|(?<=\b\p{Ll}{2,20}\.)\s|(?<=\b[0-9]{4}\.)\s"
# Matches background text: first-person statements that ask for nothing, and trailing "for context:" notes.
BACKGROUND = (
    r"(?:\A|(?<=[.?!] ))(?:I|We) (?!want|need|would|wonder)[^.?!]*\.(?=\s+\S)"
    r"|(?i:(?<=\?)\s*for (?:background|context):[^?]*+\z)"
)
# Captures the qualifier that narrows a subject, e.g. "batteries" in "risks around batteries".
FOCUS = r"\b(?:about|around|concerning|regarding) (.*)"


def _remove_phrases(text: Column, *patterns: str) -> Column:
    return regexp_replace(text, rf"\b(?:{'|'.join(patterns)})\b", "")


def _extract_topics(text: Column) -> Column:
    """Return the requested topics. "Highest price" matches ``highest_close`` but not ``last_close``."""
    matches = {topic: says(text, pattern) for topic, (_, pattern) in TOPICS.items()}
    matches["last_close"] &= (
        ~matches["highest_close"]
        & ~matches["average_close"]
        & ~says(text, "lowest|min|minimum")
    )
    return non_null_array(
        *(when(is_match, topic) for topic, is_match in matches.items())
    )


def _extract_periods(text: Column) -> Column:
    relative = non_null_array(
        *(when(says(text, pattern), name) for name, pattern in RELATIVE_PERIODS.items())
    )
    periods = array_distinct(concat(relative, find_all(text, rf"\b{YEAR}\b", 1)))
    return bind_once(
        periods, lambda arr: when(size(arr) > 0, arr).otherwise(array(lit(ANY_TIME)))
    )


def _extract_subject_terms(text: Column) -> Column:
    """Split on "and" and extract keywords from the clauses that refer to documents or request no metric."""
    clauses = F.filter(
        split(text, r"(?<!\br) and "),
        lambda clause: says(clause, "|".join(DOCUMENT_TERMS))
        | ~says(clause, ANY_TOPIC),
    )
    subject = _remove_phrases(
        array_join(clauses, " "),
        TOP_COUNT,
        YEAR,
        *RELATIVE_PERIODS.values(),
        *SOURCE_PHRASES.values(),
    )
    return bind_once(subject, _extract_keywords)


def _extract_keywords(wording: Column) -> Column:
    related = [
        when(says(wording, pattern), string_array(synonyms))
        for pattern, synonyms in RELATED_TERMS.items()
    ]
    return array_sort(
        array_except(
            flatten(non_null_array(terms(wording), *related)),
            string_array(QUESTION_STOP_WORDS),
        )
    )


def _extract_top_count(text: Column) -> Column:
    count = regexp_extract(text, rf"\b{TOP_COUNT}\b", 1)
    return coalesce(
        count.try_cast("int"),
        nullifzero(array_position(string_array(COUNT_WORDS), count)),
    )


def parse_requests(questions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per question, part and mentioned company; ``ticker`` is null if no company is mentioned.

    Parts are parsed independently, so a period or source applies only to the part that mentions it. Metric
    requests are described by ``topics``, ``periods`` (or ``unread_period`` if unsupported) and ``by_growth``.
    Document searches are described by ``subject``, ``sources`` (empty means all), an optional ``focus`` and
    an optional ``top_count`` of statements to return.
    """
    mentions = named_companies(questions, companies).groupBy("question_id")
    mentions = mentions.agg(
        collect_set("ticker").alias("tickers"), collect_set("phrase").alias("names")
    )
    parts = split(
        regexp_replace(null_to_empty(col("question")), BACKGROUND, ""), PART_END
    )

    def remove_company_name(acc: Column, name: Column) -> Column:
        return replace(acc, concat(lit(" "), name, lit(" ")), lit(" "))

    padded_text = concat_ws(" ", lit(""), terms(col("part")), lit(""))
    cleaned_text = aggregate(
        sort_array("names", asc=False), padded_text, remove_company_name
    )
    text = col("said")
    unsupported_period = regexp_substr(
        _remove_phrases(text, *RELATIVE_PERIODS.values()),
        lit(rf"\b(?:{OTHER_PERIOD})\b"),
    )
    num_partitions = get_shuffle_partitions(questions.sparkSession)
    question_parts = materialize(
        questions.repartition(num_partitions, "question_id")
        .join(mentions, "question_id", "left")
        .select(
            "question_id",
            "tickers",
            "names",
            posexplode(parts).alias("part_no", "part"),
        )
        .where((col("part") != "") | (col("part_no") == 0))
        .withColumn(
            "said",
            evaluate_once(
                replace(cleaned_text, lit("research and development"), lit("research"))
            ),
        )
        .select(
            "question_id", "part_no", explode_outer("tickers").alias("ticker"), text
        )
    )
    distinct_texts = question_parts.select(text).distinct().repartition(num_partitions)
    # `said` is null if a question mentions no company and never empty otherwise, so "" is a safe join key for null.
    join_key = null_to_empty(text).alias("wording")
    parsed = distinct_texts.select(
        join_key,
        _extract_topics(text).alias("topics"),
        _extract_periods(text).alias("periods"),
        unsupported_period.alias("unread_period"),
        says(text, GROWTH).alias("by_growth"),
        _extract_subject_terms(text).alias("subject"),
        bind_once(regexp_extract(text, FOCUS, 1), _extract_keywords).alias("focus"),
        named_sources(text).alias("sources"),
        _extract_top_count(text).alias("top_count"),
    )
    return lookup_join(
        question_parts.select("*", join_key), parsed, ["wording"], "inner"
    ).drop("said", "wording")
