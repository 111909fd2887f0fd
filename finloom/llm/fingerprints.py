"""Bottom-k sketches of a text's word shingles (Broder, 1997; Cohen and Kaplan, 2007), in built-in functions only.

A sketch is the ``k`` smallest distinct 64-bit hashes of a set, in ascending order. A set with fewer is
held whole, and all estimates about such sets are exact. Sketches that meet must share their ``k``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from finloom.functions.columns import bind_once, quoted
from finloom.llm.columns import hidden, passthrough_names, restore_columns
from finloom.operators.ordering import top_per_key

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def shingle_hashes(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """A hash of every ``words`` consecutive lower-cased words. A text with fewer has one of them all, or none."""
    found = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)

    def shingles(hashes: Column) -> Column:
        count = greatest(size(hashes) - (words - 1), lit(1))
        return transform(
            F.slice(hashes, 1, count),
            lambda first, at: xxhash64(
                first, *(get(hashes, at + step) for step in range(1, words))
            ),
        )

    return bind_once(transform(found, lambda word: xxhash64(word)), shingles)


def bottom_k(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of an array of hashes."""
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def sketch(text: Column, k: int = SKETCH_SIZE, words: int = SHINGLE_WORDS) -> Column:
    """The sketch of a whole text. That of a null or blank text is empty."""
    return bottom_k(shingle_hashes(text, words), k)


def merge(*sketches: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union. Parts of a text that overlap by ``words - 1`` words merge into that of the whole."""
    return bottom_k(concat(*sketches), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """The Jaccard similarity, estimated on the hashes for which both sketches are complete; 1 if both are empty."""

    def below(limit: Column) -> Column:
        common = size(array_intersect(left, right))
        return coalesce(
            try_divide(
                common,
                _count_at_most(left, limit) + _count_at_most(right, limit) - common,
            ),
            lit(1.0),
        )

    return bind_once(
        least(_sketch_threshold(left, k), _sketch_threshold(right, k)), below
    )


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too.

    It is 1 for an empty part, and null if the whole is so much larger that its sketch tells nothing.
    """
    comparable = bind_once(
        _sketch_threshold(whole, k), lambda limit: _count_at_most(part, limit)
    )
    return when(size(part) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(part, whole)), comparable)
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated number of distinct shingles, with a relative error of about ``1 / sqrt(k)``."""
    share_of_range = (get(hashes, k - 1).cast("double") + 2.0**63 + 1) / 2.0**64
    return coalesce((k - 1) / share_of_range, size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return array_join(transform(hashes, lambda value: lpad(F.hex(value), 16, "0")), "")


def fingerprint_documents(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    k: int = SKETCH_SIZE,
    words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Each text's ``sketch`` and estimated ``distinct_shingles``, without a shuffle. Equal texts get equal sketches."""
    kept = [
        col(quoted(name))
        for name in passthrough_names(keep, ["sketch", "distinct_shingles"])
    ]
    sketched = docs.select(*kept, sketch(col("text"), k, words).alias("sketch"))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"), k)
    )


def merge_sketches_by_key(
    parts: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """One ``sketch`` per key from those of any number of parts, such as a site's documents. Null is a key too.

    Hashes are made distinct by value, which spreads a hot key, and each task then passes on ``k`` per key.
    """
    hashes = parts.select(
        *hidden(keys), explode_outer("sketch").alias("hash")
    ).distinct()
    groups = hashes.columns[:-1]
    smallest = top_per_key(hashes, groups, [asc_nulls_last("hash")], k, "place")
    merged = smallest.groupBy(*groups).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )
    return merged.select(
        *restore_columns(keys),
        "sketch",
        estimate_distinct_count(col("sketch"), k).alias("distinct_shingles")
    )


def _sketch_threshold(hashes: Column, k: int) -> Column:
    """The value up to which a sketch holds every hash of its set."""
    return coalesce(get(hashes, k - 1), lit(2**63 - 1))


def _count_at_most(hashes: Column, limit: Column) -> Column:
    return size(F.filter(hashes, lambda value: value <= limit))
