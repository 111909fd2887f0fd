"""Train question-routing and answer-quality classifiers on human labels.

Both models are logistic regressions. A deterministic 20% of rows, selected by id, is held out for
evaluation. Predictions are generated for all rows.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    get,
    isnull,
    lit,
    log1p,
    regexp_replace,
    size,
    transform,
    when,
)

from finloom.functions.columns import bind_once
from finloom.functions.text import figures, find_all, null_to_empty, term_set, terms
from finloom.functions.vectors import dot
from finloom.operators.answers import score_answers, overlap_fraction, tally_votes
from finloom.operators.questions import ROUTES

HOLDOUT_MODULUS = 5
MIN_TRAINING_ANSWERS = 20
ROUTER_FEATURES = 2**13
# Stop when the relative change in loss falls below the tolerance; iterations are effectively unlimited.
CONVERGENCE_PARAMS = {"tol": 1e-4, "maxIter": 2**31 - 1}
TRAINING_ROWS_PER_TASK = 50_000
# Nondeterministic summation order adds floating-point noise to a fitted model; this many decimals are stable.
PROBABILITY_PLACES = 6


def _is_held_out(id_column: str) -> Column:
    return (col(id_column) % HOLDOUT_MODULUS == 0).alias("held_out")


def _filter_labelled(examples: DataFrame, held_out: bool) -> DataFrame:
    return examples.where((col("held_out") == held_out) & col("label").isNotNull())


def _fit(
    estimator: LogisticRegression, train_df: DataFrame, row_count: int
) -> LogisticRegressionModel:
    """Repartition and fit. Few rows are labelled, so each iteration would otherwise run many near-empty tasks."""
    return estimator.setParams(**CONVERGENCE_PARAMS).fit(
        train_df.repartition(row_count // TRAINING_ROWS_PER_TASK + 1)
    )


def question_examples(questions: DataFrame) -> DataFrame:
    """Return each question's ``label`` and hashed ``features``: unigrams, bigrams and % signs."""

    def add_bigrams(tokens: Column) -> Column:
        return concat(
            tokens,
            transform(
                tokens, lambda token, i: concat_ws(" ", token, get(tokens, i + 1))
            ),
        )

    # Normalize digits, since the specific year or figure is irrelevant to routing.
    text = regexp_replace(null_to_empty(col("question")), "[0-9]", "0")
    route_position = array_position(lit(list(ROUTES)), col("route_label"))
    examples = questions.select(
        "question_id",
        _is_held_out("question_id"),
        # Declare the classes in metadata so the model has all three routes even if one is missing from the labels.
        when(route_position > 0, route_position - 1.0).alias(
            "label", metadata={"ml_attr": {"type": "nominal", "vals": ROUTES}}
        ),
        concat(bind_once(terms(text), add_bigrams), find_all(text, "%")).alias("cues"),
    )
    hashing_tf = HashingTF(
        inputCol="cues", outputCol="features", numFeatures=ROUTER_FEATURES, binary=True
    )
    return hashing_tf.transform(examples).drop("cues")


def fit_router(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a router on the labelled training split of ``question_examples``, or return None if it is empty."""
    train_df = _filter_labelled(examples, held_out=False)
    row_count = train_df.count()
    if not row_count:
        return None
    # Without standardization, regularization penalizes rare terms, such as company and product names, the most.
    estimator = LogisticRegression(
        family="multinomial", regParam=max(4 / row_count, 1e-4), standardization=False
    )
    return _fit(estimator, train_df, row_count)


def predict_routes(
    examples: DataFrame, router: LogisticRegressionModel | None
) -> DataFrame:
    """Add the predicted ``route`` and its probability as ``confidence``. Without a router, route to both sources."""
    if router is None:
        return examples.withColumns(
            {"route": lit("both"), "confidence": lit(None).cast("double")}
        )
    return router.transform(examples).select(
        *examples.columns,
        lit(list(ROUTES))[col("prediction").cast("int")].alias("route"),
        F.round(
            array_max(vector_to_array(col("probability"))), PROBABILITY_PLACES
        ).alias("confidence"),
    )


def evaluate_router(predictions: DataFrame) -> DataFrame:
    """Return the question count and routing accuracy for the labelled holdout set."""
    is_correct = col("route") == lit(list(ROUTES))[col("label").cast("int")]
    return _filter_labelled(predictions, held_out=True).agg(
        count("*").alias("held_out_questions"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )


def answer_examples(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Return each answer's ``verdict`` as ``label``, with ``features`` that exclude ratings to avoid label leakage."""
    response = null_to_empty(col("response"))
    response_terms = col("said")
    unsupported_figures = array_except(
        figures(response), figures(null_to_empty(array_join("passages", " ")))
    )
    features = [
        col("groundedness"),
        col("groundedness") == 1,
        coalesce("correctness", lit(0.0)),
        isnull("correctness"),
        col("passed").eqNullSafe(True),
        size(unsupported_figures) > 0,
        overlap_fraction(response_terms, term_set(col("question"))),
        size(response_terms) == 0,
        log1p(size(response_terms)),
    ]
    return (
        score_answers(tally_votes(answers), questions)
        .withColumn("said", term_set(response))
        .select(
            "output_id",
            _is_held_out("output_id"),
            "verdict",
            (col("verdict") == "good").cast("double").alias("label"),
            array_to_vector(
                array(*(feature.cast("double") for feature in features))
            ).alias("features"),
        )
    )


def fit_answer_model(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the labelled training split of ``answer_examples``, or return None if it is too small."""
    train_df = _filter_labelled(examples, held_out=False)
    row_count = train_df.count()
    if row_count < MIN_TRAINING_ANSWERS:
        return None
    return _fit(
        LogisticRegression(family="binomial", regParam=0.01), train_df, row_count
    )


def predict_answer_quality(
    examples: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    """Add ``p_good``, the probability of a good verdict; null without a model."""
    if model is None:
        return examples.withColumn("p_good", lit(None).cast("double"))
    # Score manually: a freshly fitted binary model references its SparkSession, which cannot be serialized to tasks.
    margin = (
        dot(vector_to_array(col("features")), lit(model.coefficients.toArray()))
        + model.intercept
    )
    return examples.withColumn(
        "p_good", F.round(1 / (1 + exp(-margin)), PROBABILITY_PLACES)
    )


def evaluate_answer_model(predictions: DataFrame) -> DataFrame:
    """Return the answer count, accuracy and ROC AUC for the labelled holdout set."""
    holdout_df = _filter_labelled(predictions, held_out=True)
    has_both_classes = (
        holdout_df.dropna(subset="p_good").select("label").distinct().count() == 2
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="p_good").evaluate(holdout_df)
        if has_both_classes
        else None
    )
    return holdout_df.agg(
        count("*").alias("held_out_answers"),
        avg((F.round("p_good") == col("label")).cast("double")).alias("accuracy"),
        lit(auc).cast("double").alias("area_under_roc"),
    )
