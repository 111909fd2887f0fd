"""A word unigram model with add-one smoothing, used as a baseline for other language models."""

from collections.abc import Iterator, Sequence
from itertools import starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from finloom.llm.columns import hidden, passthrough_names, restore_columns, text_bytes
from finloom.llm.frames import collect_most_frequent, stage
from finloom.llm.lexicon import KEY_BYTES, Lexicon
from finloom.llm.ragged import Ragged
from finloom.llm.tasks import (
    batch_builder,
    derive_columns,
    cache_per_worker,
    iter_slices,
)
from finloom.llm.words import split_raw_words
from finloom.session import materialize_with_metrics

FREQUENT_WORDS = 200_000
FREQUENT_WORD_BYTES = 64
MAX_COUNTER_WORDS = 500_000
RESULT_COLUMNS = ["n_tokens", "n_known", "train_tokens", "base_score"]
WORD_COUNTS_SCHEMA = "word binary, count bigint, uses bigint"
PARTIAL_SUMS_SCHEMA = "n_words bigint, known bigint, logs double, others array<binary>"


class _WordCounter:
    """Accumulates training and total counts for up to ``MAX_COUNTER_WORDS`` short words."""

    def __init__(self):
        self._lexicon = Lexicon(MAX_COUNTER_WORDS)
        self._words = []
        self._counts = np.zeros((2, MAX_COUNTER_WORDS), np.int64)

    @property
    def room(self) -> int:
        return MAX_COUNTER_WORDS - len(self._lexicon)

    def add(self, is_training: pa.Array, texts: Ragged) -> list:
        """Count the words in a slice. Return those that are too long or exceed capacity, with their counts."""
        words, offsets = split_raw_words(texts)
        vocab_size = len(self._lexicon)
        word_ids = self._lexicon.find(words)
        missing_indices = np.flatnonzero(word_ids < 0)
        new_words = words.take(missing_indices).dictionary_encode()
        word_ids[missing_indices] = vocab_size + np.asarray(new_words.indices)
        total_counts = np.bincount(word_ids, minlength=vocab_size)
        held_out_ids = word_ids[np.repeat(~np.asarray(is_training), np.diff(offsets))]
        counts = np.stack(
            [
                total_counts - np.bincount(held_out_ids, minlength=len(total_counts)),
                total_counts,
            ]
        )
        self._counts[:, :vocab_size] += counts[:, :vocab_size]

        insert_mask = np.asarray(pc.binary_length(new_words.dictionary)) < KEY_BYTES
        insert_mask &= insert_mask.cumsum() <= self.room
        self._words.append(new_words.dictionary.filter(insert_mask))
        self._lexicon.add(self._words[-1])
        self._counts[:, vocab_size : len(self._lexicon)] = counts[:, vocab_size:][
            :, insert_mask
        ]
        return [
            new_words.dictionary.filter(~insert_mask),
            *counts[:, vocab_size:][:, ~insert_mask],
        ]

    def totals(self) -> Iterator[list]:
        """Return the accumulated words and their counts in chunks no larger than a slice."""
        end_offsets = np.cumsum([len(words) for words in self._words], dtype=np.int64)
        return (
            [words, *counts]
            for words, counts in zip(
                self._words, np.split(self._counts, end_offsets, axis=1)
            )
        )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return partial training (``count``) and total (``uses``) word counts, pre-aggregated within each task."""
    build_batch = batch_builder(WORD_COUNTS_SCHEMA)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _WordCounter()
        for (is_training,), slice_texts in iter_slices(batches):
            yield build_batch(*counter.add(is_training, slice_texts))
            if not counter.room:
                yield from starmap(build_batch, counter.totals())
                counter = _WordCounter()
        yield from starmap(build_batch, counter.totals())

    return texts.select("training", "text").mapInArrow(
        count_partition, WORD_COUNTS_SCHEMA
    )


def _log_counts(counted: pa.Table) -> tuple[Lexicon, np.ndarray]:
    """Return a lexicon of the ``counted`` words and their ``log10(count + 1)``, with a trailing 0 for other words."""
    lexicon = Lexicon(len(counted))
    lexicon.add(counted["word"].combine_chunks())
    return lexicon, np.log10(np.append(counted["count"].to_numpy(), 0) + 1)


def score_unigrams(
    docs: DataFrame,
    training: Column,
    keep: Sequence[str] = ("doc_id",),
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Compute each text's log10 probability (``base_score``) under a model fit on rows where ``training`` is true.

    Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. A token seen
    ``c`` times has probability ``(c + 1) / (train_tokens + distinct tokens + 1)``. ``n_known`` is how many of
    a text's ``n_tokens`` appear in the training data. A null or empty text has only the end token. With no
    training documents, every score is 0.

    Counts for the top ``frequent_words`` words are broadcast. Only the remaining words are looked up with
    a join, which keeps the join small and free of hot keys.
    """
    keep = passthrough_names(keep, RESULT_COLUMNS)
    texts = docs.select(
        *hidden(keep),
        training.eqNullSafe(True).alias("training"),
        text_bytes().alias("text"),
    )
    # Counts are already pre-aggregated per task, so repartition first to skip Spark's map-side aggregation.
    counts = _count_words(texts).repartition("word")
    counts = counts.groupBy("word").agg(
        F.sum("count").alias("count"), F.sum("uses").alias("uses")
    )
    counts, n_train_words, vocab_size = materialize_with_metrics(
        counts, zeroifnull(F.sum("count")), count_if(col("count") > 0)
    )
    n_train_docs = texts.where("training").count()
    short_words = counts.where(length("word") <= FREQUENT_WORD_BYTES)
    get_log_counts = cache_per_worker(
        docs.sparkSession,
        collect_most_frequent(short_words, "uses", frequent_words),
        _log_counts,
    )

    def score_frequent_words(slice_texts: Ragged) -> list:
        lexicon, log_counts = get_log_counts()
        words, offsets = split_raw_words(slice_texts)
        word_ids = lexicon.find(words)
        word_log_counts = Ragged(log_counts.take(word_ids), offsets)
        missing_indices = np.flatnonzero(word_ids < 0)
        return [
            word_log_counts.lengths,
            word_log_counts.with_values(word_log_counts.values > 0).sums(np.int64),
            word_log_counts.sums(),
            pa.LargeListArray.from_arrays(
                np.searchsorted(missing_indices, offsets), words.take(missing_indices)
            ),
        ]

    partial_sums = derive_columns(
        texts,
        col("text"),
        texts.columns[:-2],
        PARTIAL_SUMS_SCHEMA,
        score_frequent_words,
    )
    partial_sums = stage(
        partial_sums.withColumn("row", monotonically_increasing_id()), "unigram-sums"
    )
    other_sums = (
        partial_sums.select("row", explode("others").alias("word"))
        .join(counts.where(col("count") > 0).hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count("*").alias("other_known"),
            F.sum(log10(col("count") + 1)).alias("other_logs"),
        )
    )
    n_tokens = col("n_words") + 1
    log_count_sum = (
        col("logs")
        + coalesce("other_logs", lit(0.0))
        + float(np.log10(n_train_docs + 1))
    )
    return partial_sums.join(other_sums, "row", "left").select(
        *restore_columns(keep),
        n_tokens.alias("n_tokens"),
        (col("known") + coalesce("other_known", lit(0)) + min(n_train_docs, 1)).alias(
            "n_known"
        ),
        lit(n_train_words + n_train_docs).cast("bigint").alias("train_tokens"),
        (
            log_count_sum
            - n_tokens
            * float(
                np.log10(
                    n_train_words + n_train_docs + vocab_size + min(n_train_docs, 1) + 1
                )
            )
        ).alias("base_score"),
    )
