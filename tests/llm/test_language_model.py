import math
import tracemalloc
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql.functions import col

from finloom.llm import attention, queries, unigrams
from finloom.llm.attention import Architecture, AttentionModel, split_windows
from finloom.llm.language_model import TrainingSchedule, _warm_up, score_with_attention
from finloom.llm.ragged import Ragged, lengths_to_offsets
from finloom.llm.tasks import SLICE_ROWS
from finloom.llm.tokenizing import tokenizer_file
from finloom.llm.unigrams import score_unigrams
from tests.llm.samples import make_documents_df, make_edge_case_rows
from tests.support import assert_rows_equal, make_df, rows

TINY_ARCHITECTURE = Architecture(
    window=5, overlap=2, width=4, hidden=6, classes=3, embeddings=8, batch_windows=3
)
END_TOKEN_ID = 11


def ids_to_ragged(*sequences):
    return Ragged(
        np.concatenate(sequences), lengths_to_offsets([len(ids) for ids in sequences])
    )


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    model = AttentionModel.untrained(
        TINY_ARCHITECTURE,
        END_TOKEN_ID + 1,
        rng.integers(END_TOKEN_ID, size=(50, 6)),
        seed=0,
    )
    model.weights, model.token_counts = rng.normal(
        0, 0.7, len(model.weights)
    ), rng.integers(9, size=END_TOKEN_ID + 1)
    return model


def reference_unigram_scores(records, is_training):
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in records]
    counts = Counter(
        token
        for (doc_id, _), row in zip(records, tokens)
        if is_training(doc_id)
        for token in row
    )
    total = counts.total()
    return [
        (doc_id, len(row), sum(t in counts for t in row), total)
        + (
            math.fsum(
                math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in row
            ),
        )
        for (doc_id, _), row in zip(records, tokens)
    ]


@pytest.mark.parametrize("overlap", [0, 2, 4])
def test_overlapping_windows_count_every_token_once(overlap):
    ids = ids_to_ragged(
        *([*range(100, 100 + length), END_TOKEN_ID] for length in range(20))
    )
    windows, target_mask = split_windows(ids, END_TOKEN_ID, 5, overlap)
    assert np.array_equal(windows[:, 1:][target_mask], ids.values)
    assert np.array_equal(windows[:, :-1][target_mask], np.roll(ids.values, 1))


def test_predictions_are_causal_and_normalized(model):
    prefix = [3, 1, 4, 1, 5, 9]
    log_probs = np.array(
        list(
            model.log_probabilities(
                ids_to_ragged(
                    *(
                        [*prefix, next_id, END_TOKEN_ID]
                        for next_id in range(END_TOKEN_ID + 1)
                    )
                )
            )
        )
    )
    assert np.allclose(log_probs[:, :6], log_probs[0, :6])
    assert np.exp(log_probs[:, 6]).sum() == pytest.approx(1)
    other_prefix_log_probs = model.log_probabilities(
        ids_to_ragged([3, 1, 4, 7, 5, 9, 0, END_TOKEN_ID])
    ).values
    assert other_prefix_log_probs[6] != pytest.approx(log_probs[0, 6])


def test_scoring_skips_overlap_positions(model, monkeypatch):
    ids = ids_to_ragged([*range(END_TOKEN_ID), 3, 1, END_TOKEN_ID])
    forward = model._forward
    predictions = []
    windows, target_mask = split_windows(
        ids, END_TOKEN_ID, TINY_ARCHITECTURE.window, TINY_ARCHITECTURE.overlap
    )
    unmasked_predictions = forward(
        model._layers(model.weights), model.token_embedding.take(windows[:, :-1])
    )[-1]

    def spy_forward(*args):
        activations = forward(*args)
        predictions.extend(activations[-1])
        return activations

    monkeypatch.setattr(model, "_forward", spy_forward)
    model.log_probabilities(ids)
    assert len(predictions) == len(ids.values)
    assert np.allclose(predictions, unmasked_predictions[target_mask.ravel()])


def test_gradient_matches_finite_differences(model):
    ids = ids_to_ragged(
        [3, 1, 4, 1, 5, 9, 2, 6, END_TOKEN_ID], [END_TOKEN_ID], [7, 7, END_TOKEN_ID]
    )
    gradient = model.gradient(
        *split_windows(
            ids, END_TOKEN_ID, TINY_ARCHITECTURE.window, TINY_ARCHITECTURE.overlap
        )
    )
    baseline = model.log_probabilities(ids).values.mean()
    for i, derivative in enumerate(gradient):
        model.weights[i] += 1e-7
        assert (
            baseline - model.log_probabilities(ids).values.mean()
        ) / 1e-7 == pytest.approx(derivative, abs=1e-4)
        model.weights[i] -= 1e-7


@pytest.fixture
def full_batches():
    architecture = Architecture()
    windows = np.random.default_rng(0).integers(
        500, size=(12, architecture.batch_windows, architecture.window + 1)
    )
    return (
        AttentionModel.untrained(architecture, 501, windows[0], seed=0),
        windows,
        np.ones(windows[..., 1:].shape, bool),
    )


def test_training_steps_reuse_buffers(full_batches):
    model, windows, target_masks = full_batches
    model.gradient(windows[0], target_masks[0])
    tracemalloc.start()
    try:
        model.gradient(windows[1], target_masks[1])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    layer_bytes = target_masks[1].size * model.shape.width * model.weights.itemsize
    assert peak_bytes < 7 * layer_bytes


def test_gradients_are_order_independent_and_thread_safe(full_batches):
    model, windows, target_masks = full_batches
    reversed_gradients = list(map(model.gradient, windows[::-1], target_masks))
    with ThreadPoolExecutor(4) as pool:
        assert np.array_equal(
            list(pool.map(model.gradient, windows, target_masks)),
            reversed_gradients[::-1],
        )


def test_gradient_iterator_uses_updated_weights(model):
    windows, target_mask = split_windows(
        ids_to_ragged([*range(END_TOKEN_ID)] * 3 + [END_TOKEN_ID], [END_TOKEN_ID]),
        END_TOKEN_ID,
        TINY_ARCHITECTURE.window,
        0,
    )
    starts = range(0, len(windows), TINY_ARCHITECTURE.batch_windows)
    for start, gradient in zip(
        starts, model.gradients(windows, target_mask), strict=True
    ):
        batch = slice(start, start + TINY_ARCHITECTURE.batch_windows)
        assert np.array_equal(
            gradient, model.gradient(windows[batch], target_mask[batch])
        )
        model.weights -= gradient


@pytest.mark.parametrize("scored_windows", [7, 256])
def test_scores_are_independent_of_batch_size(
    full_batches, monkeypatch, scored_windows
):
    model, windows, _ = full_batches
    ids = ids_to_ragged(*(np.append(tokens, model.end_id) for tokens in windows[:3]))
    expected = model.log_probabilities(ids).values
    monkeypatch.setattr(attention, "SCORED_WINDOWS", scored_windows)
    assert np.allclose(model.log_probabilities(ids).values, expected, rtol=1e-6, atol=0)


def test_scores_are_finite_with_large_weights(model):
    model.weights = (model.weights * 100).astype(np.float32)
    assert np.isfinite(
        model.log_probabilities(
            ids_to_ragged([*range(END_TOKEN_ID), END_TOKEN_ID])
        ).values
    ).all()


def test_attention_generalizes_copy_pattern_to_held_out_text(spark):
    def generate_color_text(seed, follows_pattern):
        colors = np.random.default_rng(seed).choice(
            ["red", "green", "blue", "black"], (40, 2)
        )
        return " ".join(
            f"{first} is {first if follows_pattern else second} ."
            for first, second in colors
        )

    records = [(i, generate_color_text(i, i < 210)) for i in range(220)]
    tokenizer_path = tokenizer_file(queries.WORD_TOKENIZER)
    schedule = TrainingSchedule(warm_up_windows=1_000, epochs=2)
    scored_df = score_with_attention(
        make_documents_df(spark, records),
        tokenizer_path,
        col("doc_id") < 200,
        schedule=schedule,
    )
    scores = dict(rows(scored_df, "doc_id", "score"))
    # Forty uniform draws from four colors have a log10 probability of -24; a bigram model could not beat -48.
    assert all(-40 < scores[doc_id] < -20 for doc_id in range(200, 210))
    assert all(scores[doc_id] < -48 for doc_id in range(210, 220))


def test_embeddings_and_classes_use_all_training_tokens_regardless_of_warm_up_size(
    spark,
):
    rng = np.random.default_rng(0)
    token_probs = np.arange(1, END_TOKEN_ID + 1) / sum(range(END_TOKEN_ID + 1))
    sequences = [
        np.append(rng.choice(END_TOKEN_ID, 30, p=token_probs), END_TOKEN_ID).astype(
            np.uint8
        )
        for _ in range(300)
    ]
    tokenized_df = make_df(
        spark,
        "n_subwords bigint, ids binary",
        [(len(ids), ids.tobytes()) for ids in sequences],
    )
    warmed_up_model = _warm_up(
        tokenized_df.repartition(3),
        END_TOKEN_ID + 1,
        TINY_ARCHITECTURE,
        TrainingSchedule(warm_up_windows=2, warm_up_steps=1),
    )
    reference_model = AttentionModel.untrained(
        TINY_ARCHITECTURE,
        END_TOKEN_ID + 1,
        np.concatenate([[END_TOKEN_ID], *sequences])[None],
        seed=0,
    )
    top_tokens = [
        token for token, _ in Counter(np.concatenate(sequences).tolist()).most_common(7)
    ]
    assert warmed_up_model.token_embedding[top_tokens].tolist() == list(range(7))
    assert warmed_up_model.token_class.tolist() == reference_model.token_class.tolist()


@pytest.mark.parametrize("frequent_words", [0, 25])
def test_word_counts_are_exact_regardless_of_broadcast_limit(spark, frequent_words):
    records = make_edge_case_rows()
    scored_df = score_unigrams(
        make_documents_df(spark, records),
        col("doc_id") % 2 == 0,
        frequent_words=frequent_words,
    )
    assert_rows_equal(
        scored_df,
        reference_unigram_scores(
            records, lambda doc_id: doc_id is not None and doc_id % 2 == 0
        ),
    )


def test_word_counts_are_aggregated_across_slices_within_a_partition(spark):
    records = [(i % 3 > 0, b"One two one") for i in range(3 * SLICE_ROWS)]
    partial_counts_df = unigrams._count_words(
        make_df(spark, "training boolean, text binary", records).coalesce(1)
    )
    assert_rows_equal(
        partial_counts_df,
        [
            (b"one", 4 * SLICE_ROWS, 6 * SLICE_ROWS),
            (b"two", 2 * SLICE_ROWS, 3 * SLICE_ROWS),
        ],
    )


def test_counts_long_words_and_words_beyond_counter_capacity(spark):
    vocab_size = unigrams.MAX_COUNTER_WORDS + 70_000
    texts = [
        [b"w%d" % (word % vocab_size) for word in range(60 * i, 60 * i + 60)]
        for i in range(4 * SLICE_ROWS)
    ]
    texts = [[*words, b"the", b"long" * 9] for words in texts]
    records = [(i % 3 > 0, b" ".join(words)) for i, words in enumerate(texts)]
    partial_counts_df = unigrams._count_words(
        make_df(spark, "training boolean, text binary", records).coalesce(1)
    )
    training_counts = Counter()
    total_counts = Counter()
    for word, training_count, total_count in rows(partial_counts_df):
        training_counts[word] += training_count
        total_counts[word] += total_count
    assert total_counts == Counter(word for words in texts for word in words)
    assert training_counts == Counter(
        word for i, words in enumerate(texts) if i % 3 for word in words
    )


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.mark.parametrize(
    "kept",
    [lambda doc_id: True, is_held_out, lambda doc_id: False],
    ids=["all", "held", "none"],
)
def test_query_scores_every_row_once(spark, tmp_path, kept):
    records = [row for row in make_edge_case_rows() if kept(row[0])]
    make_documents_df(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    scored_rows = rows(queries.language_model_scores(spark, str(tmp_path)))
    assert_rows_equal(
        [(row[0], *row[2:6]) for row in scored_rows],
        reference_unigram_scores(records, lambda doc_id: not is_held_out(doc_id)),
    )
    assert all(
        row[1] == is_held_out(row[0]) and -math.inf < row[6] < 0 for row in scored_rows
    )
