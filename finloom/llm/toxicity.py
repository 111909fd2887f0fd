"""A toxicity classifier trained by positive-unlabelled (PU) learning, with no labelled clean examples.

Moderators confirm toxic documents but rarely label clean ones. Unlabelled text is a mixture of both, so the
risk on clean text is estimated by treating all of it as clean and subtracting the toxic documents' expected
contribution. Keeping that estimate non-negative prevents overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    log,
    pmod,
    rint,
    xxhash64,
    zeroifnull,
)

from finloom.llm.adam import Adam
from finloom.llm.columns import text_bytes
from finloom.llm.frames import collect_sample, in_hash_sample
from finloom.llm.ragged import Ragged, lengths_to_offsets
from finloom.llm.tasks import derive_columns, map_slices
from finloom.llm.words import PUNCTUATION_TABLE, split_words
from finloom.operators.joins import lookup_join
from finloom.session import materialize, materialize_with_metrics

# To match inflected forms, each word also yields stems: its prefixes of these lengths, written "stup*",
# and the word with a suffix of these lengths removed, written "stupi-".
STEM_LENGTHS = (4, 6)
ENDING_LENGTHS = (1, 2, 3)
# Fixed intercept: the log odds of a text that contains none of the model's terms.
BASE_LOG_ODDS = -3.0
# Minimum log-likelihood ratio of "mostly toxic" to "unrelated" for a term's counts.
MIN_EVIDENCE = 7.0
# Feature dropout: each example is also copied with a random subset of its terms, so the model learns to flag a single insult.
THINNED_COPIES, THINNED_SHARE = 2, 0.3
WEIGHT_PENALTY = 0.05
STEPS_PER_CHECK = 40


@dataclass(frozen=True)
class TrainingLimits:
    """Limits on what training collects: examples of each kind, and rows in the broadcast Bloom filter of terms to count.

    Any number of terms can share the filter's ``counted_terms`` rows, so that limit affects speed but never the model.
    """

    toxic_examples: int = 20_000
    unlabelled_examples: int = 100_000
    counted_terms: int = 200_000


def extract_terms(texts: Ragged) -> tuple[Ragged, pa.Array, np.ndarray]:
    """Return each text's distinct word ids, the terms derived from all those words, and each term's source word id."""
    words = split_words(texts, PUNCTUATION_TABLE)
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    lengths = np.asarray(pc.utf8_length(lowercased))
    terms = [lowercased]
    word_ids = [np.arange(len(lowercased))]
    for length in STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths > length))
        terms.append(
            pc.utf8_replace_slice(lowercased.take(word_ids[-1]), length, 2**31 - 1, "*")
        )
    for length in ENDING_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length + min(STEM_LENGTHS)))
        terms.append(
            pc.utf8_replace_slice(
                lowercased.take(word_ids[-1]), -length, 2**31 - 1, "-"
            )
        )
    return words.codes.distinct(), pa.concat_arrays(terms), np.concatenate(word_ids)


def _distinct_term_ids(
    words: Ragged, word_ids: np.ndarray, term_ids: pa.Array
) -> Ragged:
    """Return the distinct non-null ``term_ids`` of each text."""
    word_ids = word_ids[np.asarray(term_ids.is_valid())]
    term_ids = np.asarray(term_ids.drop_null())
    counts = np.bincount(word_ids, minlength=words.values.max(initial=0) + 1)
    words = words.where(counts.take(words.values) > 0)
    terms = Ragged(term_ids[np.argsort(word_ids)], lengths_to_offsets(counts)).take(
        words.values
    )
    return Ragged(terms.values, terms.offsets[words.offsets]).distinct()


def known_terms(texts: Ragged, vocabulary: pa.Array) -> Ragged:
    """Return the indices of the ``vocabulary`` terms that occur in each text."""
    words, terms, word_ids = extract_terms(texts)
    return _distinct_term_ids(words, word_ids, pc.index_in(terms, vocabulary))


def _count_all_terms(copies: pa.Array, texts: Ragged) -> list:
    """Return each term and its document frequency, weighted by ``1 / copies`` so duplicates count once across partitions."""
    words, terms, word_ids = extract_terms(texts)
    encoded = terms.dictionary_encode()
    term_ids = _distinct_term_ids(words, word_ids, encoded.indices)
    return [
        encoded.dictionary,
        np.bincount(
            term_ids.values, np.repeat(1 / np.asarray(copies), term_ids.lengths)
        ),
    ]


def _predict_probabilities(terms: Ragged, weights: np.ndarray) -> np.ndarray:
    return 1 / (
        1
        + np.exp(-BASE_LOG_ODDS - terms.with_values(weights.take(terms.values)).sums())
    )


def fit_positive_unlabelled(
    toxic: Ragged, unlabelled: Ragged, prior: float, num_terms: int
) -> np.ndarray:
    """Fit the ``num_terms`` weights that minimize the non-negative PU risk under the sigmoid loss.

    Weights are non-negative, so harmless text never outweighs an insult, and an L1 penalty removes terms
    that merely co-occur with one. The learning rate is halved whenever the risk plateaus.
    """
    weights = np.zeros(num_terms)
    if not len(toxic) or not len(unlabelled):
        return weights
    penalty = WEIGHT_PENALTY * prior / len(toxic)

    def compute_mean_and_gradient(terms: Ragged) -> tuple[float, np.ndarray]:
        probabilities = _predict_probabilities(terms, weights)
        gradients = np.repeat(
            probabilities * (1 - probabilities) / len(terms), terms.lengths
        )
        return probabilities.mean(), np.bincount(terms.values, gradients, len(weights))

    optimizer = Adam(weights, penalty)
    learning_rate = 0.5
    best_risk = np.inf
    while learning_rate > 0.05:
        for _ in range(STEPS_PER_CHECK):
            (toxic_mean, toxic_grad), (unlabelled_mean, unlabelled_grad) = (
                compute_mean_and_gradient(toxic),
                compute_mean_and_gradient(unlabelled),
            )
            clean_risk = unlabelled_mean - prior * toxic_mean
            clean_grad = unlabelled_grad - prior * toxic_grad
            optimizer.step(
                penalty - prior * toxic_grad + (clean_grad if clean_risk > 0 else 0),
                learning_rate,
            )
            np.maximum(weights, 0, out=weights)
        risk = prior * (1 - toxic_mean) + max(clean_risk, 0) + penalty * weights.sum()
        learning_rate = (
            learning_rate if risk < best_risk - 1e-3 * prior else learning_rate / 2
        )
        best_risk = min(risk, best_risk)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which each term (a word or a stem) adds its weight to the log odds that a text is toxic."""

    terms: pa.Array
    weights: np.ndarray

    def score(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Compute each text's ``score`` from 0 to 1 and ``predicted`` (1 if ``score >= 0.5``), without a shuffle.

        Scores depend only on the text. A text with none of the model's terms, such as a null or empty one, scores 0.047.
        """

        def classify(texts: Ragged) -> list:
            probabilities = _predict_probabilities(
                known_terms(texts, self.terms), self.weights
            )
            return [probabilities, (probabilities >= 0.5).astype(np.int32)]

        return derive_columns(
            docs, text_bytes(), keep, "score double, predicted int", classify
        )


def _bloom_filter_terms(
    df: DataFrame, candidates: DataFrame, num_slots: int
) -> DataFrame:
    """Keep rows whose ``term`` is in ``candidates``, plus false positives, using a Bloom filter of ``num_slots`` 64-bit words."""
    slot = pmod(xxhash64("term"), lit(max(num_slots, 1))).alias("slot")
    bitmask = expr(
        "shiftleft(1L, hash(term) & 63) | shiftleft(1L, shiftright(hash(term), 6) & 63)"
    )
    bloom_filter = broadcast(
        candidates.groupBy(slot).agg(bit_or(bitmask).alias("marks"))
    )
    return (
        df.select("*", slot)
        .join(bloom_filter, "slot")
        .where(bitmask.bitwiseAND(bloom_filter.marks) == bitmask)
        .select(df.columns)
    )


def _select_informative_terms(
    toxic: DataFrame,
    texts: DataFrame,
    text_counts: tuple[int, int],
    prior: float,
    limits: TrainingLimits,
) -> pa.Array:
    """Select terms whose texts are confirmed at about the same rate as toxic texts. Each distinct text counts once."""
    schema = "term string, texts double"
    doc_frequency = rint(F.sum("texts"))
    confirmed = col("confirmed")
    documents = col("documents")
    toxic_counts = map_slices(
        toxic.select(lit(1).alias("copies"), "text"), schema, _count_all_terms
    )
    # One text is not enough to distinguish insults from other rare words, and each adds at most -log(prior) to the evidence.
    is_candidate = (confirmed > 1) & (confirmed * -math.log(prior) >= MIN_EVIDENCE)
    candidates = materialize(
        toxic_counts.groupBy("term")
        .agg(doc_frequency.alias("confirmed"))
        .where(is_candidate)
    )
    corpus_counts = map_slices(texts.select("copies", "text"), schema, _count_all_terms)
    corpus_counts = _bloom_filter_terms(corpus_counts, candidates, limits.counted_terms)
    term_counts = (
        corpus_counts.groupBy("term")
        .agg(doc_frequency.alias("documents"))
        .join(candidates, "term")
    )

    # Fraction of toxic documents that are confirmed, capped below 1 so that one exception cannot disqualify a term.
    confirmation_rate = min(0.95, text_counts[0] / (prior * text_counts[1]))
    base_rate = confirmation_rate * prior
    rate = least(
        greatest(confirmed / documents, lit((confirmation_rate + base_rate) / 2)),
        lit(confirmation_rate),
    )
    log_likelihood_ratio = confirmed * log(rate / base_rate) + (
        documents - confirmed
    ) * log((1 - rate) / (1 - base_rate))
    informative_terms = term_counts.select(
        "term", log_likelihood_ratio.alias("evidence")
    ).where(col("evidence") >= MIN_EVIDENCE)
    return (
        informative_terms.toArrow()
        .sort_by([("evidence", "descending"), ("term", "ascending")])["term"]
        .combine_chunks()
    )


def _estimate_distinct_toxic_texts(
    confirmed: DataFrame, confirmation_rate: float
) -> float:
    """Estimate the number of distinct toxic texts, if each toxic document is confirmed with probability ``confirmation_rate``.

    Each confirmed text is weighted by the inverse probability that at least one of its ``copies`` is
    confirmed (Horvitz and Thompson, 1952).
    """
    histogram = sorted(confirmed.groupBy("copies").count().collect())
    return sum(
        texts / (1 - (1 - confirmation_rate) ** copies) for copies, texts in histogram
    )


def _augment_with_dropout(examples: Ragged) -> Ragged:
    copies = examples.take(np.tile(np.arange(len(examples)), 1 + THINNED_COPIES))
    keep_mask = np.random.default_rng(0).random(len(copies.values)) < THINNED_SHARE
    keep_mask[: len(examples.values)] = True
    return copies.where(keep_mask)


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    limits: TrainingLimits = TrainingLimits(),
) -> ToxicityModel:
    """Train on all of ``docs`` as unlabelled examples, and on those whose ``doc_id`` is in ``confirmed`` as positives.

    ``prior`` is the fraction of toxic documents in ``docs``, as estimated by a small random audit. Every term
    with enough evidence in the full corpus is selected; the weights are fitted to samples bounded by ``limits``.
    Exact duplicates count as one text, which is confirmed if any of them is, so they cannot dominate training.
    Null, duplicate and unknown ids in ``confirmed`` are ignored. With no confirmed documents, or
    with a prior of 0, the model has no terms and classifies nothing as toxic.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    texts = docs.select("doc_id", text_bytes().alias("text")).withColumn(
        "text_hash", xxhash64("text")
    )
    dedup_aggs = F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    toxic = lookup_join(
        texts, confirmed.select("doc_id").distinct(), ["doc_id"], "inner"
    )
    toxic = toxic.groupBy("text_hash").agg(*dedup_aggs, first("text").alias("text"))
    toxic, num_toxic_texts, num_toxic_rows = materialize_with_metrics(
        toxic, count("*"), zeroifnull(F.sum("copies"))
    )
    if not num_toxic_texts or not prior:
        return ToxicityModel(pa.array([], pa.string()), np.zeros(0))
    groups = texts.groupBy("text_hash").agg(*dedup_aggs)
    groups, num_texts, num_rows = materialize_with_metrics(
        groups, count("*"), F.sum("copies")
    )
    confirmation_rate = min(1, num_toxic_rows / (prior * num_rows))
    text_prior = min(
        1,
        _estimate_distinct_toxic_texts(
            groups.join(toxic, "text_hash", "left_semi"), confirmation_rate
        )
        / num_texts,
    )
    texts_with_counts = lookup_join(
        texts, groups.where(col("copies") > 1), ["text_hash"]
    ).fillna({"copies": 1})
    terms = _select_informative_terms(
        toxic, texts_with_counts, (num_toxic_texts, num_texts), text_prior, limits
    )

    def collect_examples(sample: DataFrame, limit: int) -> Ragged:
        key_cols = ["doc_id", "text_hash"]
        features = derive_columns(
            sample,
            col("text"),
            key_cols,
            "terms binary",
            lambda batch: [known_terms(batch, terms).to_binary()],
        )
        collected = collect_sample(features.distinct().drop("text_hash"), limit)[
            "terms"
        ].combine_chunks()
        return _augment_with_dropout(Ragged.from_binary(collected, np.int32))

    positives = collect_examples(
        toxic.where(in_hash_sample(num_toxic_texts, limits.toxic_examples)),
        limits.toxic_examples,
    )
    sampled_groups = groups.where(
        in_hash_sample(num_texts, limits.unlabelled_examples)
    ).drop("copies")
    unlabelled = collect_examples(
        lookup_join(texts.drop("doc_id"), sampled_groups, ["text_hash"], "inner"),
        limits.unlabelled_examples,
    )
    weights = fit_positive_unlabelled(positives, unlabelled, text_prior, len(terms))
    return ToxicityModel(terms.filter(weights > 0), weights[weights > 0])
