"""Document shingle sets, and a prefix filter that selects the few sets that may be similar to another.

Shingles and sets are identified by hashes. A collision matters only within a pair of documents, where its
probability is below one in a billion even for texts of 100,000 words.
"""

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col

from finloom.llm.columns import text_bytes
from finloom.llm.ragged import Ragged, run_starts
from finloom.llm.tasks import batch_builder, derive_columns, map_slices
from finloom.llm.words import shingle_hashes, split_words
from finloom.session import get_shuffle_partitions

Sizes = TypeVar("Sizes", np.ndarray, Column)

SHINGLES_PER_BUCKET = 2_000_000
MIN_BUCKETS = 64
# The two 64-bit halves of a set's 128-bit hash.
SET_KEY = ["set_hash", "set_check"]
SUMMARY_SCHEMA = "set_hash bigint, set_check bigint, size bigint"
# Each block has one count per set in `owners`. If `marks` (32-bit shingle fingerprints) is non-empty, the count
# is the number of fingerprints belonging to that set; otherwise it is the number of its shingles known to be shared.
BLOCKS_SCHEMA = "bucket int, owners array<bigint>, counts array<int>, marks binary"
SHARED_COUNTS_SCHEMA = "set_hash bigint, shared bigint"


def _ceil_div(value: Sizes, divisor: int) -> Sizes:
    return ceil(value / divisor) if isinstance(value, Column) else -(-value // divisor)


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent``%."""

    words: int = 5
    percent: int = 75

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be at least 1, and percent from 1 to 100")

    def sets(self, texts: Ragged) -> Ragged:
        """Return each text's sorted, distinct shingle hashes. Splits on ASCII whitespace and case-folds only A-Z."""
        return shingle_hashes(split_words(texts).hashes(), self.words).distinct()

    def least_overlap(self, size: Sizes) -> Sizes:
        """Return the minimum overlap with any similar set, which is also a lower bound on that set's size."""
        return _ceil_div(size * self.percent, 100)

    def prefix_length(self, size: Sizes, min_shared: Sizes | int = 1) -> Sizes:
        """Return the prefix length covering the first ``min_shared`` shingles shared with a similar set, in any order."""
        return size - self.least_overlap(size) + min_shared

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return 100 * overlap >= self.percent * (size + other_size - overlap)


def summarize(sets: Ragged) -> list[np.ndarray]:
    """Return each set's hash and size as ``SUMMARY_SCHEMA`` columns."""
    hash_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64
    ).reshape(-1, 2)
    return [hash_halves[:, 0], hash_halves[:, 1], sets.lengths]


def summarize_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Replace each row's text with the ``SUMMARY_SCHEMA`` columns of its shingle set."""
    other_cols = docs.drop("text").columns
    return derive_columns(
        docs,
        text_bytes(),
        other_cols,
        SUMMARY_SCHEMA,
        lambda texts: summarize(similarity.sets(texts)),
    )


def _required_prefix_overlap(similarity: Similarity, size: Sizes) -> Sizes:
    """Return the number of shared shingles that the filter's prefix is sized to contain."""
    return _ceil_div(similarity.least_overlap(size), 3)


def _build_prefix_blocks(
    sets: Ragged, similarity: Similarity, num_buckets: int
) -> list:
    """Encode one slice's prefixes as ``BLOCKS_SCHEMA`` columns, emitting each distinct shingle only once."""
    keys, _, sizes = summarize(sets)
    keys, rows = np.unique(keys, return_index=True)
    prefixes = sets.take(
        rows,
        similarity.prefix_length(
            sizes[rows], _required_prefix_overlap(similarity, sizes[rows])
        ),
    )
    # Pack each shingle into a bucket id and a 32-bit fingerprint. Collisions can only cause false positives.
    packed = ((prefixes.values >> 32) % num_buckets << 32) | (
        prefixes.values & 0xFFFFFFFF
    )
    order = np.argsort(packed)
    is_first = run_starts(packed[order])
    is_unique = is_first & np.append(is_first[1:], True)[: len(is_first)]
    owners = prefixes.owners[order]
    shared_counts = np.bincount(owners[~is_unique], minlength=len(keys))

    packed = packed[order[is_first]]
    owners = owners[is_first]
    group_keys = (packed >> 32).astype(np.int64) * len(keys) + owners
    order = np.argsort(group_keys)
    group_offsets = np.append(
        np.flatnonzero(run_starts(group_keys[order])), len(group_keys)
    )
    bucket_ids, set_indices = np.divmod(
        group_keys[order[group_offsets[:-1]]], len(keys)
    )
    bucket_offsets = np.append(np.flatnonzero(run_starts(bucket_ids)), len(bucket_ids))
    block_offsets = np.append(
        bucket_offsets, len(bucket_ids) + np.count_nonzero(shared_counts)
    )
    return [
        np.append(bucket_ids[bucket_offsets[:-1]], keys[len(keys) // 2] % num_buckets),
        Ragged(
            np.append(keys[set_indices], keys[shared_counts > 0]), block_offsets
        ).to_lists(),
        Ragged(
            np.append(np.diff(group_offsets), shared_counts[shared_counts > 0]),
            block_offsets,
        ).to_lists(),
        Ragged(
            packed[order].astype(np.uint32),
            np.append(group_offsets[bucket_offsets], len(group_keys)),
        ).to_binary(),
    ]


def _count_shared(blocks: pa.Table) -> list[np.ndarray]:
    """Count the fingerprints that each set shares with at least one other set within one bucket."""
    fingerprints = Ragged.from_binary(blocks["marks"].combine_chunks(), np.uint32)
    owners = blocks["owners"].combine_chunks()
    has_fingerprints = np.repeat(fingerprints.lengths > 0, owners.value_lengths())
    counts = np.asarray(blocks["counts"].combine_chunks().flatten())
    keys = owners.flatten().dictionary_encode()
    set_indices = np.asarray(keys.indices)
    num_sets = len(keys.dictionary)

    postings = np.sort(
        (fingerprints.values.astype(np.int64) << 31)
        | np.repeat(set_indices[has_fingerprints], counts[has_fingerprints])
    )
    postings = postings[run_starts(postings)]
    is_first = run_starts(postings >> 31)
    is_unique = is_first & np.append(is_first[1:], True)[: len(is_first)]
    shared_counts = np.bincount(postings[~is_unique] & (2**31 - 1), minlength=num_sets)
    shared_counts += np.bincount(
        set_indices[~has_fingerprints], counts[~has_fingerprints], num_sets
    ).astype(np.int64)
    return [
        np.asarray(keys.dictionary)[shared_counts > 0],
        shared_counts[shared_counts > 0],
    ]


def screen_sets(
    docs: DataFrame, summaries: DataFrame, num_shingles: int, similarity: Similarity
) -> DataFrame:
    """Filter ``summaries`` (``SUMMARY_SCHEMA``) to sets with enough prefix overlap to possibly be similar to another.

    Shingles are ordered by hash, and the prefix is extended until it must contain many shared shingles
    (Wang, Li and Feng, 2012), so a shared footer or phrase is not enough to pass. The ``num_shingles`` shingles
    in ``docs`` are only counted here, never joined into pairs, and cost just a few bytes each to shuffle.
    """
    num_buckets = max(
        MIN_BUCKETS,
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(num_shingles / SHINGLES_PER_BUCKET),
    )
    texts = docs.select(text_bytes())
    build_batch = batch_builder(SHARED_COUNTS_SCHEMA)
    blocks = map_slices(
        texts,
        BLOCKS_SCHEMA,
        lambda batch: _build_prefix_blocks(
            similarity.sets(batch), similarity, num_buckets
        ),
    )
    partitioned = blocks.repartitionById(num_buckets, "bucket")
    bucket_counts = partitioned.groupBy("bucket").applyInArrow(
        lambda bucket: pa.table(build_batch(*_count_shared(bucket))),
        SHARED_COUNTS_SCHEMA,
    )
    shared_counts = bucket_counts.groupBy("set_hash").agg(
        F.sum("shared").alias("shared")
    )
    min_shared = _required_prefix_overlap(
        similarity, similarity.least_overlap(col("size"))
    )
    return (
        summaries.join(shared_counts, "set_hash")
        .where(col("shared") >= min_shared)
        .select(*summaries.columns)
    )
