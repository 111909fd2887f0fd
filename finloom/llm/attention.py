"""A small causal self-attention language model in NumPy, sized to train on and score a whole corpus on CPUs.

One attention head and one feed-forward layer predict the class of the next token; within a class, a token's
probability is proportional to its smoothed count (Goodman, 2001). Each prediction therefore needs a softmax
over the classes rather than the vocabulary, and the token probabilities still sum to one.
"""

import math
import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from finloom.llm.ragged import Ragged, concat_ranges

# Logits are clipped to this magnitude so that their exponentials stay within float32 range.
MAX_SCORE = 30.0
TOKEN_PSEUDO_COUNT = 0.1
# Must be a power of two, so that the low bits of a token's rank select its context bucket.
CLUSTERING_CONTEXTS = 256
# Up to this many rows, BLAS multiplies narrow matrices directly instead of repacking them first.
PRODUCT_ROWS = 1024
CACHE_LINE_BYTES = 64
# Operands shared by all windows are tiled this many times, since NumPy is slow to broadcast small operands.
TILE_WINDOWS = 32
# Scoring batch size. It does not affect the scores, and keeps the activations within the CPU cache.
SCORED_WINDOWS = 128


@dataclass(frozen=True)
class Architecture:
    """Model dimensions. During scoring, each window shares its first ``overlap`` tokens with the previous one."""

    window: int = 16
    overlap: int = 4
    width: int = 16
    hidden: int = 16
    classes: int = 32
    embeddings: int = 2048
    batch_windows: int = 256

    def __post_init__(self):
        if not 0 <= self.overlap < self.window:
            raise ValueError("overlap must be at least 0 and less than window")

    @property
    def own_embeddings(self) -> int:
        """Number of tokens with a dedicated embedding."""
        return self.embeddings - max(1, self.embeddings // 8)

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return the weight shapes. With one head, Q and K are fused into ``affinity``, and V into ``from_context``."""
        return {
            "embedding": (self.embeddings, self.width),
            "position": (self.window, self.width),
            "affinity": (self.width, self.width),
            "from_token": (self.width, self.hidden),
            "from_context": (self.width, self.hidden),
            "to_class": (self.hidden, self.classes),
        }


def split_windows(
    ids: Ragged, end_id: int, window: int, overlap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split rows ending in ``end_id`` into sliding windows of ``window + 1`` ids, and return them with a loss mask.

    Each position predicts the next id, and ``end_id`` also serves as each row's start token. Every id is
    the target of exactly one position included in the loss, with no context from other rows.
    """
    stride, lengths = window - overlap, ids.lengths
    window_counts = 1 + np.maximum(0, -((window - lengths) // stride))
    starts = concat_ranges(np.zeros_like(window_counts), window_counts) * stride
    padding = np.full(window + 1, end_id, ids.values.dtype)
    all_windows = sliding_window_view(
        np.concatenate([padding[:1], ids.values, padding]), window + 1
    )
    # A window's mask depends only on how many ids remain and on whether it is the first window of its row.
    mask_table = np.tile(np.tri(window + 1, window, -1, bool), (2, 1))
    mask_table[window + 1 :, :overlap] = False
    remaining = np.minimum(np.repeat(lengths, window_counts) - starts, window)
    loss_mask = mask_table.take(remaining + (window + 1) * (starts > 0), axis=0)
    return all_windows[np.repeat(ids.offsets[:-1], window_counts) + starts], loss_mask


def token_ranks(counts: np.ndarray) -> np.ndarray:
    """Return each token's frequency rank, where 0 is the most frequent."""
    return np.argsort(np.argsort(-counts, kind="stable"))


def count_contexts(
    before: np.ndarray, after: np.ndarray, shape: Architecture
) -> np.ndarray:
    """Count (frequent token, preceding context) pairs from adjacent token ranks, as a flat row-major matrix."""
    pair_idx = (after * CLUSTERING_CONTEXTS + (before & (CLUSTERING_CONTEXTS - 1)))[
        after < shape.own_embeddings
    ]
    return np.bincount(pair_idx, minlength=shape.own_embeddings * CLUSTERING_CONTEXTS)


def assign_tokens(
    counts: np.ndarray, contexts: np.ndarray, shape: Architecture
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each token an embedding index and a class, based on token and context counts.

    Frequent tokens get a dedicated embedding, and the rest share the last eighth of the table. Tokens with
    similar preceding tokens are clustered into classes by k-means with a likelihood objective. The last
    class holds tokens that are unseen or share an embedding.
    """
    vocab_size = len(counts)
    rank = token_ranks(counts)
    num_dedicated = shape.own_embeddings
    embeddings = np.where(
        rank < num_dedicated,
        rank,
        num_dedicated + rank % (shape.embeddings - num_dedicated),
    )

    num_seen = min(num_dedicated, np.count_nonzero(counts))
    k = shape.classes - 1
    contexts = contexts.reshape(num_dedicated, CLUSTERING_CONTEXTS)[:num_seen].astype(
        np.float64
    )
    labels = np.arange(num_seen) % k
    log_likelihood = -math.inf
    while num_seen > k:
        cluster_counts = np.eye(k)[labels].T @ contexts + TOKEN_PSEUDO_COUNT
        scores = (
            contexts @ np.log(cluster_counts / cluster_counts.sum(1, keepdims=True)).T
        )
        if scores.max(1).sum() <= log_likelihood + 1:
            break
        labels = scores.argmax(1)
        log_likelihood = scores.max(1).sum()
    # Assign one of the rarest tokens to each class, so that no probability mass goes to an empty class.
    reverse_rank = vocab_size - 1 - rank
    return embeddings, np.where(
        reverse_rank <= k,
        reverse_rank,
        np.append(labels, k)[np.minimum(rank, num_seen)],
    )


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    if logits.max() > MAX_SCORE or logits.min() < -MAX_SCORE:
        logits.clip(-MAX_SCORE, MAX_SCORE, out=logits)
    return np.exp(logits, out=logits)


class _Buffer:
    """One matrix per window, with views as flat ``rows``, blocks of rows (``slabs``) and of windows (``tiles``)."""

    def __init__(self, memory: np.ndarray, windows: int, rows: int, columns: int):
        self.windows = memory[: windows * rows * columns].reshape(
            windows, rows, columns
        )
        self.rows = self.windows.reshape(-1, columns)
        self.slabs = self.windows.reshape(
            -1, math.gcd(windows * rows, PRODUCT_ROWS), columns
        )
        self.tiles = self.windows.reshape(
            -1, math.gcd(windows, TILE_WINDOWS), rows, columns
        )


def _aligned_zeros(size: int, dtype: np.dtype) -> np.ndarray:
    """Allocate zeros aligned to a cache line, which suits SIMD better than NumPy's default alignment."""
    memory = np.zeros(size + CACHE_LINE_BYTES, dtype)
    return memory[-memory.ctypes.data % CACHE_LINE_BYTES // dtype.itemsize :][:size]


class _Workspace:
    """Preallocated buffers for one batch size. Buffers with non-overlapping lifetimes share memory.

    In ``training``, activations are kept until their gradient is computed; otherwise only until they are consumed.
    """

    def __init__(
        self,
        shape: Architecture,
        windows: int,
        first: int,
        training: bool,
        dtype: np.dtype,
    ):
        window = shape.window
        width = shape.width
        num_positions = shape.window - first
        slot_size = (
            windows
            * window
            * max(window, width, shape.hidden, math.ceil(shape.classes / 2))
        )
        memory = _aligned_zeros((8 if training else 5) * slot_size, dtype)

        def make_buffers(slot: int, *shapes: tuple[int, int]) -> list[_Buffer]:
            return [
                _Buffer(memory[slot * slot_size :], windows, *dims) for dims in shapes
            ]

        x_dims = (window, width)
        k_dims = (width, window)
        q_dims = (num_positions, width)
        attn_dims = (num_positions, window)
        hidden_dims = (num_positions, shape.hidden)
        score_dims = (num_positions, shape.classes)
        # The scores buffer spans two slots.
        if training:
            self.inputs, self.d_direct = make_buffers(0, x_dims, x_dims)
            self.keys, self.d_inputs = make_buffers(1, k_dims, x_dims)
            self.queries, self.d_queries = make_buffers(2, q_dims, q_dims)
            self.attention, self.d_part = make_buffers(3, attn_dims, x_dims)
            self.context, self.d_affinities = make_buffers(4, q_dims, attn_dims)
            self.hidden, self.d_hidden = make_buffers(5, hidden_dims, hidden_dims)
            self.part, self.scores, self.d_context = make_buffers(
                6, hidden_dims, score_dims, q_dims
            )
        else:
            self.inputs, self.part, self.scores = make_buffers(
                0, x_dims, hidden_dims, score_dims
            )
            self.queries, self.context = make_buffers(1, q_dims, q_dims)
            self.attention, self.hidden = make_buffers(2, attn_dims, hidden_dims)
            self.keys, self.tokens = make_buffers(3, k_dims) + make_buffers(4, q_dims)

        def allocate_tile(like: _Buffer) -> np.ndarray:
            return _aligned_zeros(like.tiles[0].size, dtype).reshape(
                like.tiles[0].shape
            )

        self.position, self.causal_mask, self.zeros = (
            allocate_tile(self.inputs),
            allocate_tile(self.attention),
            allocate_tile(self.hidden),
        )
        self.causal_mask[:], self.identity = np.tri(window)[first:], np.eye(
            window, dtype=dtype
        )
        # Offset of each position's first class in the flattened scores.
        self.first_classes = np.arange(windows * num_positions) * shape.classes
        num_slabs, slab_rows, _ = self.scores.slabs.shape
        self._row_values = np.zeros((num_slabs, 2, slab_rows), dtype)
        self._across = _aligned_zeros(slab_rows * max(window, shape.classes), dtype)

    def by_row(self, ufunc: np.ufunc, matrix: _Buffer, values: np.ndarray) -> None:
        """Apply ``ufunc`` in place to each row of ``matrix`` and the corresponding element of ``values``.

        For short rows, multiplying by a matrix of ones is faster than broadcasting. BLAS is only used if
        the inner dimension is at least two, so it is padded with zeros.
        """
        slabs = matrix.slabs
        scratch = self._across[: slabs[0].size].reshape(slabs.shape[1:])
        ones = _ones((2, slabs.shape[2]), slabs.dtype)
        self._row_values[:, 0] = values.reshape(slabs.shape[:2])
        for slab, padded_values in zip(slabs, self._row_values.mT):
            ufunc(slab, np.matmul(padded_values, ones, out=scratch), out=slab)


@lru_cache(maxsize=6)
def _get_workspace(
    thread: int,
    shape: Architecture,
    windows: int,
    first: int,
    training: bool,
    dtype: np.dtype,
) -> _Workspace:
    """Return a workspace that is cached per ``thread`` and reused across batches."""
    return _Workspace(shape, windows, first, training, dtype)


@cache
def _flat_indices(shape: tuple[int, ...]) -> np.ndarray:
    return np.arange(math.prod(shape)).reshape(shape)


def _scatter_add_rows(totals: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Scatter-add ``values`` into ``rows`` of ``totals``. A complex view adds two elements at a time."""
    if totals.shape[1] % 2 == 0:
        totals, values = (
            array.view(np.result_type(array, np.complex64))
            for array in (totals, values)
        )
    np.add.at(
        totals.ravel(),
        _flat_indices(totals.shape).take(rows, axis=0).ravel(),
        values.ravel(),
    )


@cache
def _ones(shape: int | tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    return np.ones(shape, dtype)


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each row with a matrix-vector product, which is much faster than ``sum`` for short rows."""
    return matrix @ _ones(matrix.shape[1], matrix.dtype)


def _batch_slices(windows: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, windows, size))


@dataclass
class AttentionModel:
    """Attention model with all ``weights`` in one flat vector, so separately trained replicas are easy to average."""

    shape: Architecture
    token_embedding: np.ndarray
    token_class: np.ndarray
    token_counts: np.ndarray
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, shape: Architecture, vocab_size: int, sample: np.ndarray, seed: int
    ) -> "AttentionModel":
        """Create a randomly initialized model from an in-memory sample of windows."""
        counts = np.bincount(sample.ravel(), minlength=vocab_size)
        ranks = token_ranks(counts).take(sample)
        return cls.from_counts(
            shape, counts, count_contexts(ranks[:, :-1], ranks[:, 1:], shape), seed
        )

    @classmethod
    def from_counts(
        cls, shape: Architecture, counts: np.ndarray, contexts: np.ndarray, seed: int
    ) -> "AttentionModel":
        """Create a randomly initialized model from a corpus's token and context counts."""
        num_weights = sum(map(math.prod, shape.shapes().values()))
        weights = (
            np.random.default_rng(seed).normal(0, 0.15, num_weights).astype(np.float32)
        )
        return cls(
            shape,
            *assign_tokens(counts, contexts, shape),
            np.zeros(len(counts)),
            weights
        )

    @property
    def end_id(self) -> int:
        return len(self.token_class) - 1

    def log_probabilities(self, ids: Ragged) -> Ragged:
        """Return the natural log probability of each id given the preceding ids. Rows must end in ``end_id``."""
        codes = self._token_codes()
        packed = ids.with_values(codes.take(ids.values))
        windows, mask = split_windows(
            packed, codes[self.end_id], self.shape.window, self.shape.overlap
        )
        class_log_probs = np.empty(mask.shape, self.weights.dtype)
        layers = self._layers(self.weights)
        # After a text's first window, the overlap only provides context and needs no predictions.
        for first, indices in (
            (0, np.flatnonzero(mask[:, 0])),
            (self.shape.overlap, np.flatnonzero(~mask[:, 0])),
        ):
            class_log_probs[indices, first:] = self._class_scores(
                layers, windows.take(indices, axis=0), first
            )
        counts = self.token_counts + TOKEN_PSEUDO_COUNT
        in_class_log_probs = np.log(
            counts / np.bincount(self.token_class, counts)[self.token_class]
        )
        return ids.with_values(
            class_log_probs[mask] + in_class_log_probs.take(ids.values)
        )

    def gradient(self, windows: np.ndarray, loss_mask: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean cross-entropy over the positions selected by ``loss_mask``."""
        return self._gradient(
            self._layers(self.weights),
            *self._decoded(self._token_codes().take(windows)),
            loss_mask
        )

    def gradients(
        self, windows: np.ndarray, loss_mask: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ``gradient`` of each mini-batch. The weights may be updated in place between batches."""
        layers, (rows, classes) = self._layers(self.weights), self._decoded(
            self._token_codes().take(windows)
        )
        for batch in _batch_slices(len(windows), self.shape.batch_windows):
            yield self._gradient(layers, rows[batch], classes[batch], loss_mask[batch])

    def _token_codes(self) -> np.ndarray:
        """Pack each token's embedding index and class into one small integer, so that a single lookup gives both."""
        codes = self.token_embedding * self.shape.classes + self.token_class
        return codes.astype(np.min_scalar_type(max(self.shape.classes, codes.max())))

    def _decoded(
        self, windows: np.ndarray, first: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack windows of codes into embedding indices, and target classes for positions ``first`` onward."""
        rows = windows // self.shape.classes
        return rows[:, :-1], (windows - rows * self.shape.classes)[:, first + 1 :]

    def _gradient(
        self,
        layers: dict[str, np.ndarray],
        rows: np.ndarray,
        classes: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        rows = rows.astype(np.intp)
        workspace, exp_logits = self._forward(layers, rows, training=True)
        inputs = workspace.inputs
        attention = workspace.attention
        context = workspace.context
        hidden = workspace.hidden
        gradient = np.empty_like(self.weights)
        layer_grads = self._layers(gradient)

        def linear_backward(d_outputs: np.ndarray, layer: str, out: _Buffer) -> _Buffer:
            np.matmul(d_outputs, np.ascontiguousarray(layers[layer].T), out=out.slabs)
            return out

        loss_weights = loss_mask.ravel() * exp_logits.dtype.type(
            1 / max(1, np.count_nonzero(loss_mask))
        )
        workspace.by_row(
            np.multiply, workspace.scores, loss_weights / _row_sums(exp_logits)
        )
        d_scores = workspace.scores.rows
        np.subtract.at(
            d_scores.ravel(), workspace.first_classes + classes.ravel(), loss_weights
        )
        np.matmul(hidden.rows.T, d_scores, out=layer_grads["to_class"])
        relu_mask = hidden.rows > 0
        d_hidden = linear_backward(
            workspace.scores.slabs, "to_class", workspace.d_hidden
        )
        d_hidden.rows *= relu_mask
        np.matmul(inputs.rows.T, d_hidden.rows, out=layer_grads["from_token"])
        np.matmul(context.rows.T, d_hidden.rows, out=layer_grads["from_context"])

        d_context = linear_backward(d_hidden.slabs, "from_context", workspace.d_context)
        d_affinities = workspace.d_affinities
        expected_grad = _row_sums(
            np.multiply(d_context.rows, context.rows, out=context.rows)
        )
        np.matmul(d_context.windows, workspace.keys.windows, out=d_affinities.windows)
        workspace.by_row(np.subtract, d_affinities, expected_grad)
        d_affinities.rows *= attention.rows

        d_inputs = workspace.d_inputs.windows
        d_queries = workspace.d_queries
        np.matmul(attention.windows.mT, d_context.windows, out=d_inputs)
        d_inputs += np.matmul(
            d_affinities.windows.mT,
            workspace.queries.windows,
            out=workspace.d_part.windows,
        )
        np.matmul(d_affinities.windows, inputs.windows, out=d_queries.windows)
        np.matmul(inputs.rows.T, d_queries.rows, out=layer_grads["affinity"])
        d_direct = linear_backward(d_queries.slabs, "affinity", workspace.d_direct)
        d_direct.rows += linear_backward(
            d_hidden.slabs, "from_token", workspace.d_part
        ).rows
        d_inputs += d_direct.windows
        d_inputs.sum(0, out=layer_grads["position"])
        layer_grads["embedding"].fill(0)
        _scatter_add_rows(layer_grads["embedding"], rows, d_inputs)
        return gradient

    def _class_scores(
        self, layers: dict[str, np.ndarray], windows: np.ndarray, first: int
    ) -> np.ndarray:
        """Return the log probability of the next token's class at positions ``first`` onward in windows of codes."""
        rows, classes = self._decoded(windows, first)
        probs = np.empty(classes.shape, self.weights.dtype)
        for batch in _batch_slices(len(windows), SCORED_WINDOWS):
            workspace, exp_logits = self._forward(layers, rows[batch], first)
            target_exp_logits = exp_logits.take(
                workspace.first_classes + classes[batch].ravel()
            )
            np.divide(
                target_exp_logits, _row_sums(exp_logits), out=probs[batch].ravel()
            )
        return np.log(probs, out=probs)

    def _forward(
        self,
        layers: dict[str, np.ndarray],
        rows: np.ndarray,
        first: int = 0,
        training: bool = False,
    ) -> tuple[_Workspace, np.ndarray]:
        """Run the forward pass and return the workspace and exponentiated class logits for positions ``first`` onward.

        In ``training``, the workspace also retains every layer's activations. The next batch overwrites it.
        """
        workspace = _get_workspace(
            threading.get_ident(),
            self.shape,
            len(rows),
            first,
            training,
            self.weights.dtype,
        )
        inputs = workspace.inputs.windows
        attention = workspace.attention
        hidden = workspace.hidden
        # Indices are always in range; mode="clip" only stops NumPy from copying the output.
        layers["embedding"].take(rows, axis=0, out=inputs, mode="clip")
        workspace.position[:] = layers["position"]
        workspace.inputs.tiles += workspace.position
        tokens = workspace.tokens if first else workspace.inputs
        if first:
            tokens.windows[:] = inputs[:, first:]
        np.matmul(tokens.slabs, layers["affinity"], out=workspace.queries.slabs)
        # Transposing by multiplying with the identity matrix is faster than copying.
        np.matmul(inputs.mT, workspace.identity, out=workspace.keys.windows)
        np.matmul(
            workspace.queries.windows, workspace.keys.windows, out=attention.windows
        )
        _exponentiate(attention.rows)
        attention.tiles *= workspace.causal_mask
        workspace.by_row(np.multiply, attention, 1 / _row_sums(attention.rows))
        np.matmul(attention.windows, inputs, out=workspace.context.windows)
        np.matmul(tokens.slabs, layers["from_token"], out=hidden.slabs)
        hidden.slabs += np.matmul(
            workspace.context.slabs, layers["from_context"], out=workspace.part.slabs
        )
        np.maximum(hidden.tiles, workspace.zeros, out=hidden.tiles)
        np.matmul(hidden.slabs, layers["to_class"], out=workspace.scores.slabs)
        return workspace, _exponentiate(workspace.scores.rows)

    def _layers(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        layers, start = {}, 0
        for name, shape in self.shape.shapes().items():
            layers[name] = vector[start : start + math.prod(shape)].reshape(shape)
            start += math.prod(shape)
        return layers
