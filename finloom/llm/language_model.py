"""Train the attention model on a corpus and score every document with it."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from finloom.llm.adam import Adam
from finloom.llm.attention import (
    CLUSTERING_CONTEXTS,
    Architecture,
    AttentionModel,
    count_contexts,
    split_windows,
    token_ranks,
)
from finloom.llm.bulk_merges import BulkEncoder
from finloom.llm.columns import hidden, passthrough_names, restore_columns, text_bytes
from finloom.llm.frames import collect_sample, stage, sum_vectors
from finloom.llm.ragged import Ragged
from finloom.llm.tasks import derive_columns, map_slices, iter_slices
from finloom.llm.tokenizing import SharedTokenizer

RESULT_COLUMNS = ["n_subwords", "score"]


@dataclass(frozen=True)
class TrainingSchedule:
    """A warm-up on at most ``warm_up_windows`` sampled windows, then ``epochs`` passes over all training text."""

    warm_up_windows: int = 50_000
    warm_up_steps: int = 400
    warm_up_rate: float = 0.02
    epochs: int = 1
    rate: float = 0.003
    seed: int = 0


def _init_model(
    tokenized: DataFrame, vocab_size: int, arch: Architecture, seed: int
) -> AttentionModel:
    """Initialize a model, assigning embeddings and classes from the token and context counts in ``tokenized``."""
    id_type = np.min_scalar_type(vocab_size - 1)

    def aggregate_counts(
        size: int, count_fn: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = sum(
                (count_fn(ids.view(id_type).values) for _, ids in iter_slices(batches)),
                np.zeros(size, np.int64),
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(sums), "count": sums[sums > 0]}
            )

        cell_counts = tokenized.select("ids").mapInArrow(
            count_partition, "cell bigint, count bigint"
        )
        cell_counts = (
            cell_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
        )
        return np.bincount(
            cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy(), size
        )

    token_counts = aggregate_counts(
        vocab_size, lambda ids: np.bincount(ids, minlength=vocab_size)
    )
    rank_by_id = token_ranks(token_counts).astype(np.int32)

    def count_bigrams(ids: np.ndarray) -> np.ndarray:
        # Every text ends with the EOS token, so rolling also makes EOS the context of each text's first token.
        ranks = rank_by_id.take(ids)
        return count_contexts(np.roll(ranks, 1), ranks, arch)

    context_counts = aggregate_counts(
        arch.own_embeddings * CLUSTERING_CONTEXTS, count_bigrams
    )
    return AttentionModel.from_counts(arch, token_counts, context_counts, seed)


def _warm_up(
    tokenized: DataFrame,
    vocab_size: int,
    arch: Architecture,
    schedule: TrainingSchedule,
) -> AttentionModel:
    """Pretrain on a sample to get close enough to a minimum that replicas trained from the result can be averaged."""
    id_type = np.min_scalar_type(vocab_size - 1)
    total_windows = (
        tokenized.agg(F.sum(ceil(col("n_subwords") / arch.window))).first()[0] or 1
    )

    def sample_windows(id_bytes: Ragged) -> list:
        windows, loss_mask = split_windows(
            id_bytes.view(id_type), vocab_size - 1, arch.window, 0
        )
        random_values = np.random.default_rng(
            [schedule.seed, len(id_bytes.values)]
        ).random(len(windows))
        is_sampled = random_values < schedule.warm_up_windows / total_windows
        return [loss_mask[is_sampled].sum(1), list(map(bytes, windows[is_sampled]))]

    sample = map_slices(
        tokenized.select("ids"), "length bigint, window binary", sample_windows
    )
    sample = collect_sample(sample, schedule.warm_up_windows)
    windows = np.frombuffer(b"".join(sample["window"].to_pylist()), id_type).reshape(
        -1, arch.window + 1
    )
    loss_mask = np.arange(arch.window) < sample["length"].to_numpy()[:, None]

    model = _init_model(tokenized, vocab_size, arch, schedule.seed)
    optimizer = Adam(model.weights)
    rng = np.random.default_rng(schedule.seed)
    for lr in np.linspace(
        schedule.warm_up_rate,
        schedule.rate,
        schedule.warm_up_steps if len(windows) else 0,
    ):
        batch = rng.integers(len(windows), size=arch.batch_windows)
        optimizer.step(model.gradient(windows[batch], loss_mask[batch]), float(lr))
    return model


def _train_epoch(
    tokenized: DataFrame, model: AttentionModel, schedule: TrainingSchedule, epoch: int
) -> AttentionModel:
    """Train one model replica per partition, then average the replicas weighted by token count."""
    id_type = np.min_scalar_type(model.end_id)
    broadcast_weights = tokenized.sparkSession.sparkContext.broadcast(model.weights)
    template = replace(model, weights=None, token_counts=None)
    vocab_size = len(model.token_counts)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = replace(template, weights=broadcast_weights.value.copy())
        counts = np.zeros(vocab_size)
        optimizer = Adam(replica.weights)
        rng = np.random.default_rng(
            [schedule.seed, epoch, TaskContext.get().partitionId()]
        )
        for _, id_bytes in iter_slices(batches):
            ids = id_bytes.view(id_type)
            counts += np.bincount(ids.values, minlength=vocab_size)
            windows, loss_mask = split_windows(
                ids, replica.end_id, replica.shape.window, 0
            )
            order = rng.permutation(len(windows))
            for gradient in replica.gradients(
                windows.take(order, axis=0), loss_mask.take(order, axis=0)
            ):
                optimizer.step(gradient, schedule.rate)
        if counts.any():
            yield pa.record_batch(
                {
                    "vector": [
                        np.concatenate(
                            [counts, replica.weights * counts.sum()]
                        ).tobytes()
                    ]
                }
            )

    total = sum_vectors(
        tokenized.select("ids").mapInArrow(train_partition, "vector binary"),
        vocab_size + len(model.weights),
    )
    counts, weighted_sum = np.split(total, [vocab_size])
    if not counts.any():
        return model
    return replace(
        model,
        token_counts=counts,
        weights=(weighted_sum / counts.sum()).astype(np.float32),
    )


def score_with_attention(
    docs: DataFrame,
    tokenizer_path: str,
    is_training: Column,
    keep: Sequence[str] = ("doc_id",),
    arch: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> DataFrame:
    """Train a model on the documents where ``is_training`` is true and return every text's log10 probability ``score``.

    Texts are tokenized once, and neither texts nor tokens are shuffled. A text's ``n_subwords`` tokens,
    including the final EOS token, are scored in overlapping windows, each exactly once. A null or empty text
    consists of only the EOS token. With no training documents, the scores come from the untrained model.
    The model depends on the seed and on how the documents are partitioned.
    """
    keep = passthrough_names(keep, RESULT_COLUMNS)
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path, BulkEncoder)
    end_id = tokenizer.size
    id_type = np.min_scalar_type(end_id)

    def tokenize(slice_texts: Ragged) -> list:
        ids = tokenizer.encode(slice_texts)
        ids_with_eos = ids.with_values(ids.values.astype(id_type)).append(end_id)
        return [ids_with_eos.lengths, ids_with_eos.to_binary()]

    texts = docs.select(
        *hidden(keep), is_training.alias("training"), text_bytes().alias("text")
    )
    tokenized = stage(
        derive_columns(
            texts,
            col("text"),
            texts.columns[:-1],
            "n_subwords bigint, ids binary",
            tokenize,
        ),
        "ids",
    )
    model = _warm_up(tokenized.where("training"), end_id + 1, arch, schedule)
    for epoch in range(schedule.epochs):
        model = _train_epoch(tokenized.where("training"), model, schedule, epoch)

    def score_slice(id_bytes: Ragged) -> list:
        return [model.log_probabilities(id_bytes.view(id_type)).sums() / math.log(10)]

    scored = derive_columns(
        tokenized, col("ids"), tokenized.columns[:-1], "score double", score_slice
    )
    return scored.select(*restore_columns(keep), *RESULT_COLUMNS)
