"""Derive an investment view (increase, hold or decrease) for each earnings call from its transcript alone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    greatest,
    lit,
    map_from_entries,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from finloom.functions.columns import bind_once, evaluate_once, non_null_array
from finloom.functions.formatting import fill
from finloom.functions.models import TextModel
from finloom.functions.text import null_to_empty, split_sentences, terms
from finloom.operators.prompting import extract_columns_with_model
from finloom.operators.transcripts import THEMES, extract_remarks

DECISIONS = ("Increase", "Hold", "Decrease")
VIEW_COLUMNS = {
    "decision": "string",
    "confidence": "int",
    "rationale": "string",
    "catalysts": "array<string>",
    "risks": "array<string>",
}
MAX_RISKS = 2

# Keywords that indicate positive or negative sentiment.
FAVORABLE = (
    "accelerated",
    "added",
    "brisk",
    "buyback",
    "buybacks",
    "climbed",
    "drove",
    "eased",
    "growth",
    "improved",
    "lifted",
    "raised",
    "record",
    "renewed",
    "repaid",
    "strong",
)
UNFAVORABLE = (
    "competition",
    "cut",
    "declined",
    "delayed",
    "fell",
    "loss",
    "missed",
    "patchy",
    "pressure",
    "shortage",
    "slow",
    "slowed",
    "soft",
    "supply",
    "uneven",
    "weak",
)
# Keywords for each category of near-term catalyst.
CATALYSTS = {
    "outlook": ("expect", "expects"),
    "launch": ("launch", "plan", "priority", "rollout"),
    "investment": ("capex", "expansion"),
}
RISK_TOPICS = THEMES["headwinds"]
# A negation flips the polarity of a keyword that follows within a few words in the same clause.
NEGATION = (
    r"(?:\b(?:no|not(?! only)|never|neither|nor|without|hardly|failed to|lack of)|n['’]t)"
    r"(?: (?!but |and )[\p{L}-]++){0,3}? "
)

# Management commentary has a positive bias, so an increase requires a clear majority of favorable statements.
INCREASE_THRESHOLD = 0.7
DECREASE_THRESHOLD = 0.45
# Statement count at which the evidence weight in the confidence score reaches 0.5.
CONFIDENCE_HALF_SATURATION = 4

VIEW_PROMPT = (
    "Judge this earnings call from its transcript alone. Reply with one JSON object: decision (Increase, "
    "Hold or Decrease), confidence (an integer from 0 to 100), rationale (a few sentences), catalysts (a "
    "list) and risks (a list of the two that would change your view). Cite remarks as [Role, HH:MM:SS].\n\n"
)


def _match_cues(cues: tuple[str, ...]) -> tuple[Column, Column]:
    """Return two boolean columns: whether the sentence has a non-negated cue, and whether it has a negated one."""
    cue_pattern = (
        rf"(?:{'|'.join(cues)})\b(?: (?:{'|'.join(FAVORABLE + UNFAVORABLE)})\b)*"
    )
    sentence = col("sentence")
    negated_pattern = f"(?i){NEGATION}{cue_pattern}"
    return regexp_replace(sentence, negated_pattern, " ").rlike(
        rf"(?i)\b{cue_pattern}"
    ), sentence.rlike(negated_pattern)


def _aggregate_evidence(calls: DataFrame) -> DataFrame:
    """Aggregate management statements by call and category into a count and the first and last cited quotations."""
    sentence_terms = col("terms")
    statements = (
        extract_remarks(calls)
        .where(~col("citation").rlike("(?i)analyst|operator"))
        .select(
            "doc_id",
            "line_no",
            "citation",
            posexplode(split_sentences(col("remark"))).alias("at", "sentence"),
        )
        .withColumn("terms", evaluate_once(terms(col("sentence"))))
    )
    (has_positive, has_negated_positive), (has_negative, has_negated_negative) = (
        _match_cues(FAVORABLE),
        _match_cues(UNFAVORABLE),
    )
    sentiment = (
        when(has_negative | has_negated_positive, -1)
        .when(has_positive | has_negated_negative, 1)
        .otherwise(0)
    )
    statements = statements.withColumn("tone", evaluate_once(sentiment))
    is_positive = col("tone") > 0
    is_negative = col("tone") < 0
    category_conditions = {
        "good": is_positive,
        "bad": is_negative,
        **{
            category: _match_cues(cues)[0] & ~is_negative
            for category, cues in CATALYSTS.items()
        },
        **{
            topic: array_contains(sentence_terms, topic) & ~is_positive
            for topic in RISK_TOPICS
        },
    }
    quotation = struct(
        "line_no", "at", fill('"{}" {}', col("sentence"), col("citation")).alias("text")
    )
    category = explode(
        non_null_array(
            *(when(condition, name) for name, condition in category_conditions.items())
        )
    )
    first_last_aggs = F.min("quoted")["text"].alias("first"), F.max("quoted")[
        "text"
    ].alias("last")
    category_stats = (
        statements.select("doc_id", quotation.alias("quoted"), category.alias("kind"))
        .groupBy("doc_id", "kind")
        .agg(struct(count("*").alias("count"), *first_last_aggs).alias("tally"))
    )
    return category_stats.groupBy("doc_id").agg(
        map_from_entries(collect_list(struct("kind", "tally"))).alias("evidence")
    )


def _view_by_rules(calls: DataFrame) -> DataFrame:
    def get_count(category: str) -> Column:
        return coalesce(col("evidence")[category]["count"], lit(0))

    def get_first_quotation(category: str) -> Column:
        return col("evidence")[category]["first"]

    num_positive = get_count("good")
    num_negative = get_count("bad")
    sentiment = (num_positive + 1) / (num_positive + num_negative + 2)
    decision = (
        when(sentiment >= INCREASE_THRESHOLD, "Increase")
        .when(sentiment < DECREASE_THRESHOLD, "Decrease")
        .otherwise("Hold")
    )
    confidence = (
        100
        * greatest(sentiment, 1 - sentiment)
        * (num_positive + num_negative)
        / (num_positive + num_negative + CONFIDENCE_HALF_SATURATION)
    )
    rationale = concat_ws(
        "\n",
        fill(
            "Management's statements: {} favorable, {} unfavorable.",
            num_positive,
            num_negative,
        ),
        fill("For: {}", get_first_quotation("good")),
        fill("Against: {}", get_first_quotation("bad")),
        when(
            num_positive + num_negative == 0,
            "The call gives no ground to change a position.",
        ),
    )

    def build_risk(rank: Column, topic: str, quotation: Column) -> Column:
        return when(
            quotation.isNotNull(),
            struct(
                rank.alias("rank"), lit(topic).alias("topic"), quotation.alias("text")
            ),
        )

    def deduplicate_and_format(ranked_risks: Column) -> Column:
        unique_risks = F.filter(
            ranked_risks,
            lambda risk, i: array_position(ranked_risks["text"], risk["text"]) == i + 1,
        )
        return transform(
            unique_risks, lambda risk: fill("{}: {}", risk["topic"], risk["text"])
        )

    # Rank risk topics by descending frequency, followed by any other negative statements.
    risks = [
        build_risk(-get_count(topic), topic, get_first_quotation(topic))
        for topic in RISK_TOPICS
    ]
    risks += [
        build_risk(num_negative + i, "other", col("evidence")["bad"][field])
        for i, field in enumerate(["first", "last"])
    ]
    return (
        calls.drop("text")
        .join(_aggregate_evidence(calls), "doc_id", "left")
        .withColumns(
            {
                "decision": decision,
                "confidence": F.round(confidence).cast("int"),
                "rationale": rationale,
                "catalysts": array_distinct(
                    non_null_array(*map(get_first_quotation, CATALYSTS))
                ),
                "risks": bind_once(
                    sort_array(non_null_array(*risks)), deduplicate_and_format
                ),
            }
        )
    )


def investment_views(calls: DataFrame, model: TextModel | None = None) -> DataFrame:
    """Return the decision, confidence (0 to 100), rationale, catalysts and top two risks for each call.

    If given, ``model`` is prompted with the full transcript, and malformed output becomes null. Otherwise, the
    decision follows the sentiment of management's statements. This heuristic is a screen for prioritizing calls,
    not a forecast, and its confidence only reflects the amount and consistency of the evidence.
    """
    prompt = concat(lit(VIEW_PROMPT), null_to_empty(col("text")))
    views = (
        _view_by_rules(calls)
        if model is None
        else extract_columns_with_model(calls, prompt, model, VIEW_COLUMNS)
    )
    decision = col("decision")
    confidence = col("confidence")
    return views.select(
        "doc_id",
        "ticker",
        "fiscal_year",
        "fiscal_quarter",
        when(decision.isin(*DECISIONS), decision).alias("decision"),
        when(confidence.between(0, 100), confidence).alias("confidence"),
        "rationale",
        "catalysts",
        F.slice("risks", 1, MAX_RISKS).alias("risks"),
        lit("rules" if model is None else "model").alias("method"),
    )
