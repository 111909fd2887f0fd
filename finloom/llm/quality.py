"""Score document quality by combining text features with a site-level prior."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    try_parse_url,
    xxhash64,
)

from finloom.llm.columns import hidden, passthrough_names, restore_columns, text_bytes
from finloom.llm.frames import collect_sample, in_hash_sample, stage
from finloom.llm.ragged import Ragged, run_starts
from finloom.llm.site_priors import with_site_prior
from finloom.llm.tasks import derive_columns
from finloom.llm.words import shingle_hashes, split_words
from finloom.operators.joins import lookup_join

MAX_EXAMPLES = 50_000
RESULT_COLUMNS = ["text_score", "site_prior", "score", "predicted"]
# Byte classes whose relative frequencies are features: uppercase letters, digits, punctuation, symbols and newlines.
BYTE_CLASSES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b".,;:?'\"()-",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
]
SHORT_WORD_BYTES = 3
NUM_FEATURES = len(BYTE_CLASSES) + 6
# Ratios are smoothed with this pseudocount of ordinary words to avoid extreme values on very short texts.
PLAIN_WORDS = 10
PLAIN_WORD_BYTES = 5
L2_PENALTY = 0.3


def extract_text_features(texts: Ragged) -> np.ndarray:
    """Compute ``NUM_FEATURES`` language-agnostic features per text, covering byte classes, word lengths and repetition."""
    words = split_words(texts)
    codes = words.codes
    word_lengths = Ragged.from_binary(words.vocabulary).lengths.take(codes.values)
    is_repeat = ~run_starts(codes.values)
    is_repeat[codes.offsets[:-1][codes.lengths > 0]] = False
    trigrams = shingle_hashes(codes.with_values(codes.values.astype(np.uint64) + 1), 3)
    word_stats = [
        codes.with_values(np.log(word_lengths / PLAIN_WORD_BYTES)).sums(),
        codes.with_values(word_lengths <= SHORT_WORD_BYTES).sums(),
        codes.with_values(is_repeat).sums(),
        codes.lengths - codes.distinct().lengths,
        trigrams.lengths - trigrams.distinct().lengths,
    ]
    byte_counts = np.stack([np.bincount(text, minlength=256) for text in texts])
    byte_class_counts = [
        byte_counts[:, list(byte_class)].sum(1) for byte_class in BYTE_CLASSES
    ]
    return np.column_stack(
        [
            *(
                count / (texts.lengths + PLAIN_WORDS * PLAIN_WORD_BYTES)
                for count in byte_class_counts
            ),
            *(stat / (codes.lengths + PLAIN_WORDS) for stat in word_stats),
            np.log1p(codes.lengths),
        ]
    )


def fit_log_likelihood_ratio(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the log-likelihood ratio of good versus bad text and return the weights, with the intercept last.

    Uses logistic regression with damped Newton steps and the sample's log odds as a fixed offset.
    """
    if len(set(labels)) < 2:
        return np.zeros(NUM_FEATURES + 1)
    mean = features.mean(0)
    std = np.maximum(features.std(0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    offset = math.log(labels.mean() / (1 - labels.mean()))
    weights = np.zeros(NUM_FEATURES + 1)

    def loss(candidate: np.ndarray) -> float:
        margins = (2 * labels - 1) * (design @ candidate + offset)
        return np.logaddexp(0, -margins).sum() + L2_PENALTY / 2 * candidate @ candidate

    while True:
        probs = 0.5 + 0.5 * np.tanh((design @ weights + offset) / 2)
        hessian = (design.T * (probs * (1 - probs))) @ design + L2_PENALTY * np.eye(
            NUM_FEATURES + 1
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - L2_PENALTY * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            return np.append(
                weights[:-1] / std, weights[-1] - weights[:-1] @ (mean / std)
            )


def parse_url_site(url: Column) -> tuple[Column, Column]:
    """Return a URL's host without a ``www.`` or ``m.`` prefix and its top-level directory, or nulls if it is malformed."""
    host = regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")
    return host, regexp_extract(try_parse_url(url, lit("PATH")), r"^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    keep: Sequence[str] = ("doc_id",),
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Estimate the probability ``score`` that each document is good; ``predicted`` is 1 when ``score >= 0.5``.

    ``text_score`` comes from a text feature classifier trained on at most ``max_examples`` documents with
    ``labels.quality``. ``site_prior`` is the expected fraction of good documents, estimated from all
    documents with the same ``host`` and ``path``. ``score`` is the posterior given that prior and the text.

    A null host or path is treated as a separate site, and null text as empty. Labels other than 0 and 1
    are ignored, and a document with conflicting labels counts as bad. Text features have no effect unless
    both classes are present; with no labels, every score is 0.5.
    """
    keep = passthrough_names(keep, RESULT_COLUMNS)
    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
    )
    site_keys = [
        xxhash64(host).alias("host"),
        xxhash64(host, host.isNull(), path).alias("path"),
    ]
    texts = docs.select(*hidden(keep), "doc_id", *site_keys, text_bytes().alias("text"))

    def featurize(batch: Ragged) -> list:
        return [
            Ragged(
                extract_text_features(batch).ravel(),
                np.arange(len(batch) + 1) * NUM_FEATURES,
            ).to_lists()
        ]

    featurized = stage(
        derive_columns(
            texts, col("text"), texts.columns[:-1], "signals array<double>", featurize
        ),
        "signals",
    )
    featurized = lookup_join(featurized, valid_labels, ["doc_id"])
    examples = featurized.where(col("label").isNotNull())
    n_labeled, n_positive = examples.agg(
        F.count("*"), count_if(col("label") == 1)
    ).first()
    sample = collect_sample(
        examples.where(in_hash_sample(n_labeled, max_examples)).select(
            "label", "signals"
        ),
        max_examples,
    )
    features = np.asarray(sample["signals"].combine_chunks().flatten()).reshape(
        -1, NUM_FEATURES
    )
    *weights, intercept = fit_log_likelihood_ratio(
        features, sample["label"].to_numpy()
    ).tolist()

    log_likelihood_ratio = sum(
        (col("signals")[i] * weight for i, weight in enumerate(weights)), lit(intercept)
    )
    global_prior = (n_positive + 1) / (n_labeled + 2)

    def posterior(prior: Column) -> Column:
        return prior / (prior + (1 - prior) * exp(-col("evidence")))

    text_scored = featurized.withColumn("evidence", log_likelihood_ratio).withColumn(
        "text_score", posterior(lit(global_prior))
    )
    scored = with_site_prior(text_scored, global_prior).withColumn(
        "score", posterior(col("site_prior"))
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int")).select(
        *restore_columns(keep), *RESULT_COLUMNS
    )
