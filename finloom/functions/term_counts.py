"""Executor-side cosine similarity between term-frequency vectors for bounded batches of questions and passages.

Term counts are in the map columns ``asked`` (questions) and ``held`` (passages), alongside their squared norms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finloom.functions.vectors import best_columns

# Parallel arrays of question row indices, passage row indices and similarity scores.
Scored = tuple[np.ndarray, np.ndarray, np.ndarray]

ENTRIES_TYPE = pa.list_(pa.struct({"key": pa.int64(), "value": pa.int32()}))
QUESTIONS_PER_BATCH = 128
# Terms that occur in more than this fraction of passages use dense matrix multiplication.
DENSE_THRESHOLD = 1 / 16


def _flatten_entries(
    counts: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten a map column into parallel arrays of row indices, terms and counts."""
    entries = counts.combine_chunks().cast(ENTRIES_TYPE)
    terms, values = entries.flatten().flatten()
    return (
        np.asarray(pc.list_parent_indices(entries)),
        np.asarray(terms),
        np.asarray(values, dtype=np.float64),
    )


def _match_indices(
    probe_keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Inner-join two key arrays and return the indices into each array for every matching pair."""
    starts = np.searchsorted(sorted_keys, probe_keys)
    counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
    probe_idx = np.repeat(np.arange(len(probe_keys)), counts)
    return (
        probe_idx,
        np.arange(len(probe_idx)) + (starts + counts - np.cumsum(counts))[probe_idx],
    )


def _cosine_similarities(
    dot_products: np.ndarray, q_sq_norms: np.ndarray, p_sq_norms: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities with a single division of integer values, so equal scores tie exactly."""
    return np.sqrt(
        dot_products * dot_products / (q_sq_norms * np.maximum(p_sq_norms, 1))
    )


def best_of_all(
    questions: pa.Table, passages: pa.Table, limit: int
) -> Iterator[Scored]:
    """Yield the top ``limit`` passages per question by cosine similarity, breaking ties by passage order."""
    p_rows, p_terms, p_counts = _flatten_entries(passages["held"])
    vocabulary, term_ids, doc_freq = np.unique(
        p_terms, return_inverse=True, return_counts=True
    )
    is_dense = doc_freq > DENSE_THRESHOLD * len(passages)
    p_matrix = np.zeros((is_dense.sum(), len(passages)))
    dense_mask = is_dense[term_ids]
    p_matrix[(np.cumsum(is_dense) - 1)[term_ids[dense_mask]], p_rows[dense_mask]] = (
        p_counts[dense_mask]
    )
    sparse_idx = np.flatnonzero(~dense_mask)[np.argsort(p_terms[~dense_mask])]
    dense_terms = vocabulary[is_dense]
    p_rows = p_rows[sparse_idx]
    p_terms = p_terms[sparse_idx]
    p_counts = p_counts[sparse_idx]
    for start in range(0, len(questions), QUESTIONS_PER_BATCH):
        batch = questions.slice(start, QUESTIONS_PER_BATCH)
        q_rows, q_terms, q_counts = _flatten_entries(batch["asked"])
        q_entry_idx, dense_rows = _match_indices(q_terms, dense_terms)
        unique_dense_rows, q_cols = np.unique(dense_rows, return_inverse=True)
        q_matrix = np.zeros((len(batch), len(unique_dense_rows)))
        q_matrix[q_rows[q_entry_idx], q_cols] = q_counts[q_entry_idx]
        dot_products = q_matrix @ p_matrix[unique_dense_rows]
        q_entry_idx, p_entry_idx = _match_indices(q_terms, p_terms)
        np.add.at(
            dot_products.ravel(),
            q_rows[q_entry_idx] * len(passages) + p_rows[p_entry_idx],
            q_counts[q_entry_idx] * p_counts[p_entry_idx],
        )
        scores = _cosine_similarities(
            dot_products,
            np.asarray(batch["asked_squares"])[:, None],
            np.asarray(passages["held_squares"]),
        )
        top_idx = best_columns(scores, limit)
        question_idx = np.repeat(np.arange(len(batch)), top_idx.shape[1])
        yield start + question_idx, top_idx.ravel(), scores[
            question_idx, top_idx.ravel()
        ]


def listed_pairs(questions: pa.Table, passages: pa.Table) -> Iterator[Scored]:
    """Score each question against every passage whose index terms (``listed``) include one of its terms."""
    p_rows, p_terms, p_counts = _flatten_entries(passages["held"])
    encoded = pa.array(p_terms).dictionary_encode()
    entry_keys = np.asarray(encoded.indices, dtype=np.int64) * len(passages) + p_rows
    order = np.argsort(entry_keys)
    term_ids = np.argsort(np.asarray(encoded.dictionary))
    entry_keys = entry_keys[order]
    p_counts = p_counts[order]
    vocabulary = np.asarray(encoded.dictionary)[term_ids]
    term_lists = passages["listed"].combine_chunks()
    order = np.argsort(np.asarray(term_lists.flatten()))
    index_terms = np.asarray(term_lists.flatten())[order]
    postings = np.asarray(pc.list_parent_indices(term_lists))[order]
    p_sq_norms = np.asarray(passages["held_squares"])
    for start in range(0, len(questions), QUESTIONS_PER_BATCH):
        batch = questions.slice(start, QUESTIONS_PER_BATCH)
        q_rows, q_terms, q_counts = _flatten_entries(batch["asked"])
        match_idx, posting_idx = _match_indices(q_terms, index_terms)
        question_idx, passage_idx = np.divmod(
            np.unique(q_rows[match_idx] * len(passages) + postings[posting_idx]),
            len(passages),
        )
        q_entry_idx, vocab_idx = _match_indices(q_terms, vocabulary)
        pair_idx, match_idx = _match_indices(question_idx, q_rows[q_entry_idx])
        shared_idx, p_entry_idx = _match_indices(
            term_ids[vocab_idx[match_idx]] * len(passages) + passage_idx[pair_idx],
            entry_keys,
        )
        dot_products = np.bincount(
            pair_idx[shared_idx],
            q_counts[q_entry_idx[match_idx[shared_idx]]] * p_counts[p_entry_idx],
            len(question_idx),
        )
        q_sq_norms = np.asarray(batch["asked_squares"])
        yield start + question_idx, passage_idx, _cosine_similarities(
            dot_products, q_sq_norms[question_idx], p_sq_norms[passage_idx]
        )
