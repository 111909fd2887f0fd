"""Exact Jaccard self-join on word shingles, with prefix filtering under multiple orderings (Rong et al., 2013).

Under any global ordering of shingles, two similar sets share a shingle within their prefixes. The first
ordering puts rare shingles first, and its prefixes generate the candidate pairs. A candidate must then pass
the prefix filter under additional, independent orderings before the full sets are fetched and compared.

Documents with identical sets are deduplicated into one node, and only nodes that pass a prefilter are indexed.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_max,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from finloom.functions.columns import evaluate_once
from finloom.llm.columns import hidden, restore_columns, text_bytes
from finloom.llm.frames import stage
from finloom.llm.ragged import Ragged
from finloom.llm.shingle_sets import (
    SET_KEY,
    Similarity,
    screen_sets,
    summarize_documents,
)
from finloom.llm.tasks import derive_columns
from finloom.llm.words import odd_multipliers
from finloom.operators.components import connected_components
from finloom.operators.joins import lookup_join, salted_join
from finloom.session import materialize, materialize_with_metrics

FILTER_ORDERS = 2
# Shingles in fewer sets than this are treated as equally rare, so their counts need not be stored.
MIN_COMMON_FREQUENCY = 6
POSTINGS_PER_STAR = 512


@dataclass(frozen=True)
class ShingleIndex:
    """An inverted index of a corpus for the similarity join, materialized in shared storage.

    ``members`` maps each document to its set. ``sets`` has one row per distinct set, with its ``node`` id and
    ``first_id``. ``profiles`` and ``postings`` hold the shingles and prefixes of the sets that passed the prefilter.
    """

    similarity: Similarity
    members: DataFrame
    sets: DataFrame
    profiles: DataFrame
    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, similarity: Similarity, num_orders: int = FILTER_ORDERS
    ) -> "ShingleIndex":
        docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        members, total_shingles = materialize_with_metrics(
            summarize_documents(docs, similarity), F.sum("size")
        )
        first_doc = F.min(struct(col("doc_id").alias("first_id"), "text_hash")).alias(
            "first"
        )
        valid_members = members.where("doc_id IS NOT NULL AND size > 0")
        sets = valid_members.groupBy(*SET_KEY, "size").agg(
            first_doc, count("*").alias("copies")
        )
        sets = materialize(
            sets.select(
                "*", "first.*", monotonically_increasing_id().alias("node")
            ).drop("first")
        )
        candidates = screen_sets(docs, sets, total_shingles or 0, similarity)
        profiles = stage(
            _candidate_profiles(docs, candidates, similarity, num_orders), "shingles"
        )
        return cls(
            similarity,
            members,
            sets,
            profiles,
            materialize(_rare_first_postings(profiles, similarity)),
        )

    def star_pairs(self) -> DataFrame:
        """Pair each node with the most central node of each of its posting lists. Long lists form several stars.

        This generates about one pair per node, which is enough to connect most of a near-duplicate group.
        """
        star_id = pmod(
            xxhash64("shingle", "node"), floor(col("holders") / POSTINGS_PER_STAR) + 1
        )
        hub = first("node").over(
            Window.partitionBy("shingle", star_id).orderBy(desc("centrality"), "node")
        )
        return _distinct_pairs(self.postings.select("node", hub.alias("other_node")))

    def remaining_pairs(self, components: DataFrame) -> DataFrame:
        """Return every candidate pair whose nodes are in different ``components``.

        Each such pair has a node outside the largest component of its posting list. Only those nodes probe
        the index, so an already connected group is never joined with itself.
        """
        postings = self.postings.select("shingle", "node", "size", "rest").join(
            components, "node", "left"
        )
        postings = postings.withColumn("component", coalesce("component", "node"))
        counts = postings.groupBy("shingle", "component").agg(
            count("*").alias("nodes"), F.min("size").alias("size")
        )
        shingle_stats = counts.groupBy("shingle").agg(
            max_by("component", "nodes").alias("largest"),
            F.min("size").alias("smallest"),
            count("*").alias("parts"),
        )
        cross_component = lookup_join(
            postings,
            shingle_stats.where("parts > 1").drop("parts"),
            ["shingle"],
            "inner",
        )
        cross_component = materialize(
            cross_component.where(
                self.similarity.reached(col("rest"), col("size"), col("smallest"))
            )
        )

        columns = ["node", "size", "rest", "component"]
        probes = cross_component.where("component != largest").select(
            "shingle", *columns
        )
        targets = cross_component.select(
            "shingle", *(col(name).alias(f"other_{name}") for name in columns)
        )
        # Positional filter: from their first common shingle on, both sets must have enough shingles left.
        positional_filter = self.similarity.reached(
            least("rest", "other_rest"), col("size"), col("other_size")
        )
        joined = salted_join(probes, targets, ["shingle"])
        return _distinct_pairs(
            joined.where(
                (col("component") != col("other_component")) & positional_filter
            )
        )

    def filter_by_orders(self, pairs: DataFrame) -> DataFrame:
        """Keep the ``pairs`` that pass the prefix filter under every additional ordering."""
        prefix_cols = [
            name for name in self.profiles.columns if name.startswith("prefix_")
        ]
        size = col("size")
        other_size = col("other_size")
        paired = self._with_profiles(pairs, ["size", *prefix_cols])
        for left, right in ((col(name), col(f"other_{name}")) for name in prefix_cols):
            # In the prefix that ends first, a shingle missing from the other prefix is missing from that entire set.
            max_overlap = when(
                array_max(left) <= array_max(right),
                size - F.size(array_except(left, right)),
            )
            max_overlap = max_overlap.otherwise(
                other_size - F.size(array_except(right, left))
            )
            paired = paired.where(
                self.similarity.reached(max_overlap, size, other_size)
            )
        return paired.select("node", "other_node")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the similarity threshold, with their ``jaccard`` similarity."""
        paired = self._with_profiles(self.filter_by_orders(pairs), ["size", "shingles"])
        overlap = col("overlap")
        size = col("size")
        other_size = col("other_size")
        intersection_size = F.size(array_intersect("shingles", "other_shingles")).cast(
            "bigint"
        )
        with_overlap = paired.withColumn("overlap", evaluate_once(intersection_size))
        similar = with_overlap.where(self.similarity.reached(overlap, size, other_size))
        return similar.select(
            "node",
            "other_node",
            (overlap / (size + other_size - overlap)).alias("jaccard"),
        )

    def _with_profiles(self, pairs: DataFrame, columns: list[str]) -> DataFrame:
        """Add both nodes' profile ``columns`` to each pair. Profiles are scanned once; only matches are shuffled."""
        endpoints = pairs.withColumn("end", explode(array("node", "other_node")))
        profiles = self.profiles.select(
            col("node").alias("end"), struct(*columns).alias("profile")
        )
        grouped = lookup_join(profiles, endpoints, ["end"], "inner").groupBy(
            "node", "other_node"
        )
        # All filters are symmetric, so the order of the two profiles does not matter.
        paired = grouped.agg(collect_list("profile").alias("both"))
        profile_pair = col("both")
        left, right = (
            [profile_pair[i][name].alias(side + name) for name in columns]
            for i, side in enumerate(["", "other_"])
        )
        return paired.select("node", "other_node", *left, *right)


def _distinct_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = [
        least("node", "other_node").alias("node"),
        greatest("node", "other_node").alias("other_node"),
    ]
    return pairs.where("node != other_node").select(*endpoints).distinct()


def _candidate_profiles(
    docs: DataFrame, candidates: DataFrame, similarity: Similarity, num_orders: int
) -> DataFrame:
    """Compute each candidate's shingles, and its prefix under each additional ordering as 32-bit ranks."""

    def build_profiles(texts: Ragged) -> list:
        sets = similarity.sets(texts)
        prefixes = []
        for multiplier in odd_multipliers("shingle order", num_orders):
            # Shingles with colliding ranks count as one, which is safe because it only extends the prefix.
            ranks = sets.with_values(
                (sets.values * multiplier >> 32).astype(np.uint32).view(np.int32)
            ).distinct()
            lengths = np.minimum(ranks.lengths, similarity.prefix_length(sets.lengths))
            prefixes.append(ranks.take(np.arange(len(sets)), lengths).to_lists())
        return [sets.lengths, sets.view(np.int64).to_lists(), *prefixes]

    candidate_keys = candidates.select(
        col("first_id").alias("doc_id"), "text_hash", "node"
    )
    texts = (
        lookup_join(docs, candidate_keys, ["doc_id", "text_hash"], "inner")
        .select("node", "text")
        .distinct()
    )
    schema = [
        "size bigint",
        "shingles array<bigint>",
        *(f"prefix_{order} array<int>" for order in range(num_orders)),
    ]
    return derive_columns(
        texts, text_bytes(), ["node"], ", ".join(schema), build_profiles
    )


def _rare_first_postings(profiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Build postings for each node's prefix in rarest-first order. ``rest`` counts the shingles from each one on."""
    shingles = profiles.select("node", "size", explode("shingles").alias("shingle"))
    frequent = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where(col("holders") >= MIN_COMMON_FREQUENCY)
    )
    with_frequency = lookup_join(shingles, frequent, ["shingle"]).fillna(0, ["holders"])
    window = Window.partitionBy("node").orderBy("holders", "shingle")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = with_frequency.withColumns(
        {
            "rest": col("size") + 1 - row_number().over(window),
            "centrality": avg("holders").over(full_window),
        }
    )
    return ranked.where(col("rest") >= similarity.least_overlap(col("size")))


def _with_first_of_group(index: ShingleIndex) -> DataFrame:
    """Return the members with their group representative's ``first_id`` and ``first_hash`` (null for singletons)."""
    stars = connected_components(index.links(index.star_pairs()).drop("jaccard"))
    components = connected_components(
        stars.union(index.links(index.remaining_pairs(stars)).drop("jaccard"))
    )
    sets = index.sets.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    first_doc = struct("first_id", col("text_hash").alias("first_hash")).alias("first")
    sets = materialize(
        sets.select(
            *SET_KEY, first_doc, coalesce("component", "node").alias("component")
        )
    )
    representatives = (
        sets.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("component", "first.*")
    )
    labeled_sets = lookup_join(sets.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    return lookup_join(index.members, labeled_sets, SET_KEY)


def similar_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    The groups are exact. A first pass links nodes to the hubs of their posting lists, and a second verifies every
    candidate pair that is not yet connected, so the cost of a near-duplicate group is proportional to its size.

    A text shorter than the shingle size yields a single shingle. A null or blank text has no shingles and
    forms its own group. Rows with a null id are never matched and have a null group. Rows with a duplicate
    id are each compared by their own text.
    """
    component_id = when(col("doc_id").isNotNull(), coalesce("first_id", "doc_id"))
    members = _with_first_of_group(ShingleIndex.build(docs, similarity))
    return members.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, and each document's set. A set's id is its smallest ``doc_id``.

    Pairs have ``doc_id``, a greater or equal ``other_doc_id`` and ``jaccard``; members have ``doc_id`` and
    ``set_id``. Both exclude rows with a null id or no words. The number of pairs is quadratic in the size
    of a near-duplicate group, so prefer ``similar_groups`` when only the groups are needed.
    """
    index = ShingleIndex.build(docs, similarity)
    links = index.links(
        index.remaining_pairs(
            index.sets.select("node", col("node").alias("component")).limit(0)
        )
    )
    set_ids = index.sets.select("node", "first_id")
    labeled_links = links.join(set_ids, "node").join(
        set_ids.toDF("other_node", "other_id"), "other_node"
    )
    id_cols = [
        least("first_id", "other_id").alias("doc_id"),
        greatest("first_id", "other_id").alias("other_doc_id"),
    ]
    members = lookup_join(
        index.members.where("doc_id IS NOT NULL"),
        index.sets.select(*SET_KEY, "first_id"),
        SET_KEY,
        "inner",
    )
    return labeled_links.select(*id_cols, "jaccard"), members.select(
        "doc_id", col("first_id").alias("set_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id in each ``similar_groups`` group, preserving all columns.

    Rows with a duplicate id are each compared by their own text; ties within a group go to the smaller text hash.
    Rows with the same id and text are deduplicated. All other rows with no words or a null id are kept.
    """
    should_keep = expr(
        "doc_id IS NULL OR first_id IS NULL OR (doc_id = first_id AND text_hash = first_hash)"
    )
    grouped = _with_first_of_group(ShingleIndex.build(docs, similarity)).groupBy(
        "doc_id", "text_hash"
    )
    keep_flags = grouped.agg(
        bool_or(should_keep).alias("stays"), count("*").alias("rows")
    )
    null_safe_id = [
        col("doc_id").isNull().alias("unnamed"),
        coalesce("doc_id", lit(0)).alias("id"),
    ]
    duplicate_keys = keep_flags.where("NOT stays OR rows > 1").select(
        *null_safe_id, "text_hash", "stays"
    )
    keyed_docs = docs.select(
        *hidden(docs.columns), *null_safe_id, xxhash64("text").alias("text_hash")
    )
    join_keys = ["unnamed", "id", "text_hash"]
    flagged = lookup_join(keyed_docs, duplicate_keys, join_keys)
    deduplicated = flagged.where("stays").dropDuplicates(join_keys)
    return (
        flagged.where("stays IS NULL")
        .union(deduplicated)
        .select(*restore_columns(docs.columns))
    )
