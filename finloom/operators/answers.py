"""Scoring of logged assistant answers and aggregation of human feedback."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from finloom.functions.columns import bind_once, evaluate_once
from finloom.functions.dates import utc_date
from finloom.functions.numbers import ratio
from finloom.functions.text import term_set
from finloom.operators.joins import lookup_join

MIN_GROUNDEDNESS = 0.8
MIN_CORRECTNESS = 0.5
MIN_TUNING_EXAMPLES = 20
AGENT_DAY_KEY = ["agent", "answer_date"]


def filter_by_kind(outputs: DataFrame, kind: str) -> DataFrame:
    """Filter logged outputs to one kind: extraction, memo or answer."""
    return outputs.where(col("kind") == kind)


def overlap_fraction(items: Column, reference: Column) -> Column:
    """Return the fraction of the set ``items`` found in ``reference``, or 0 if ``items`` is empty."""
    return coalesce(
        ratio(size(array_intersect(items, reference)), size(items)), lit(0.0)
    )


def score_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``groundedness``, ``correctness`` and ``passed``, along with the question and its expected answer.

    Groundedness is the fraction of the answer's terms found in its passages. Correctness is the term-level
    F1 score against the expected answer, or null if there is none. Both metrics are lexical, not semantic.
    """
    response_terms = col("_said")
    expected_terms = col("_expected")
    joined = lookup_join(
        answers,
        questions.select("question_id", "question", "expected_answer"),
        ["question_id"],
    )
    with_terms = joined.withColumns(
        {
            "_said": term_set(col("response")),
            "_expected": term_set(col("expected_answer")),
        }
    )
    f1_numerator = 2 * size(array_intersect(response_terms, expected_terms))
    scored = with_terms.withColumns(
        {
            "groundedness": overlap_fraction(
                response_terms, term_set(array_join("passages", " "))
            ),
            "correctness": when(
                size(expected_terms) > 0,
                ratio(f1_numerator, size(response_terms) + size(expected_terms)),
            ),
        }
    )
    meets_thresholds = (col("groundedness") >= MIN_GROUNDEDNESS) & (
        col("correctness") >= MIN_CORRECTNESS
    )
    return scored.withColumn(
        "passed", when(isnotnull("correctness"), meets_thresholds)
    ).drop("_said", "_expected")


def question_report(scores: DataFrame) -> DataFrame:
    """Count the passed, failed and ungraded answers for each question."""
    return scores.groupBy("question_id").agg(
        count("*").alias("answers"),
        count_if("passed").alias("passes"),
        count_if(~col("passed")).alias("failures"),
        count_if(isnull("passed")).alias("ungraded"),
    )


def daily_score_sums(scores: DataFrame) -> DataFrame:
    """Aggregate counts and sums per assistant and UTC day. Unlike averages, these can be updated incrementally."""
    return scores.groupBy(
        "agent", utc_date(col("created_at")).alias("answer_date")
    ).agg(
        count("*").alias("answers"),
        count("passed").alias("graded"),
        count_if("passed").alias("passes"),
        F.sum("groundedness").alias("groundedness"),
        F.sum("correctness").alias("correctness"),
    )


def daily_quality(sums: DataFrame) -> DataFrame:
    """Convert the sums from ``daily_score_sums`` to averages."""
    return sums.select(
        *AGENT_DAY_KEY,
        "answers",
        "graded",
        "passes",
        ratio(col("groundedness"), col("answers")).alias("avg_groundedness"),
        ratio(col("correctness"), col("graded")).alias("avg_correctness"),
    )


def _counted_votes(ratings: Column) -> Column:
    """Filter to good and bad ratings, keeping the last one per named reviewer and all anonymous ones."""

    def normalize_vote(entry: Column, position: Column) -> Column:
        return struct(
            entry["reviewer"].alias("voter"),
            position.alias("position"),
            lower(trim(entry["rating"])).alias("rating"),
            when(trim(entry["correction"]) != "", entry["correction"]).alias(
                "correction"
            ),
        )

    def dedup_by_voter(sorted_votes: Column) -> Column:
        return F.filter(
            sorted_votes,
            lambda vote, i: ~(
                vote["voter"] == get(sorted_votes, i + 1)["voter"]
            ).eqNullSafe(True),
        )

    votes = F.filter(
        transform(coalesce(ratings, array()), normalize_vote),
        lambda vote: vote["rating"].isin("good", "bad"),
    )
    return bind_once(sort_array(votes), dedup_by_voter)


def tally_votes(answers: DataFrame) -> DataFrame:
    """Replace ``ratings`` with vote counts, ``corrections`` and the majority ``verdict`` (null on a tie)."""
    votes = col("votes")
    good = col("good_votes")
    bad = col("bad_votes")
    with_counts = answers.withColumn(
        "votes", evaluate_once(_counted_votes(col("ratings")))
    ).withColumns(
        {
            "good_votes": size(array_remove(votes["rating"], "bad")),
            "bad_votes": size(array_remove(votes["rating"], "good")),
            "corrections": array_compact(votes["correction"]),
        }
    )
    return with_counts.withColumn(
        "verdict", when(good > bad, "good").when(bad > good, "bad")
    ).drop("votes", "ratings")


def _is_labelled() -> Column:
    return col("good_votes") + col("bad_votes") > 0


def labelled_examples(answer_votes: DataFrame) -> DataFrame:
    """Select answers with at least one vote as tuning examples."""
    return answer_votes.where(_is_labelled()).select(
        "agent",
        "output_id",
        "question_id",
        "response",
        "good_votes",
        "bad_votes",
        "verdict",
        "corrections",
    )


def summarize_feedback(answer_votes: DataFrame) -> DataFrame:
    """Count votes and corrections per assistant, and flag whether it has enough labelled answers for tuning."""
    summary = answer_votes.groupBy("agent").agg(
        count("*").alias("answers"),
        count_if(_is_labelled()).alias("labelled_answers"),
        F.sum("good_votes").alias("good_votes"),
        F.sum("bad_votes").alias("bad_votes"),
        F.sum(size("corrections")).alias("corrections"),
    )
    return summary.withColumn(
        "ready_to_tune", col("labelled_answers") >= MIN_TUNING_EXAMPLES
    )
