"""Cluster the spellings in a column into categories by fuzzy matching, without a list of known variants.

Two normalized forms match if their edit distance is at most one per five characters of the longer form.
Each category is a connected component of the match graph. The result is exact without comparing all pairs:

* If the longer form allows ``t`` edits and is split into ``t + 1`` segments, at least one segment appears
  unchanged in the shorter form near its original position (Li, Deng, Wang and Feng, 2011). Segments
  therefore serve as blocking keys: only forms that share one can match.
* Most misspellings of a name match each other, so each form is first compared only with the most frequent
  form in each of its blocks. This connects nearly all of a category, and the second pass only needs to
  compare forms in different groups.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    overlay,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from finloom.functions.text import normalize_spelling
from finloom.operators.components import connected_components, relabel
from finloom.operators.joins import lookup_join, salted_join
from finloom.session import materialize, get_shuffle_partitions

CHARACTERS_PER_EDIT = 5


def _allowed_edits(length: Column) -> Column:
    return floor(length / CHARACTERS_PER_EDIT).cast("int")


def _within_edit_distance(left_col: str, right_col: str) -> Column:
    max_edits = _allowed_edits(greatest(F.length(left_col), F.length(right_col)))
    return call_function("levenshtein", col(left_col), col(right_col), max_edits) >= 0


def _blocking_keys(forms: DataFrame) -> DataFrame:
    """Generate a blocking key for each segment a form could share with a form of equal or greater length.

    ``is_own`` marks keys from the form's own segmentation.
    """
    length = F.length("form")
    target_length = col("longer")
    index = col("index")
    shift = col("shift")
    max_edits = _allowed_edits(target_length)
    distinct_lengths = forms.agg(collect_set(length)).scalar()

    def get_offset(segment_idx: Column) -> Column:
        return floor(segment_idx.cast("bigint") * target_length / (max_edits + 1)).cast(
            "int"
        )

    # At least one unchanged segment has at most `index` edits before it and at most `max_edits - index` after it.
    shifts = sequence(
        greatest(-index, length - target_length - (max_edits - index)),
        least(index, length - target_length + (max_edits - index)),
    )
    segment = substr(
        col("form"),
        get_offset(index) + shift + 1,
        get_offset(index + 1) - get_offset(index),
    )
    return (
        forms.withColumn("sizes", distinct_lengths)
        .withColumn("longer", explode("sizes"))
        .where((target_length - length).between(0, max_edits))
        .withColumn("index", explode(sequence(lit(0), max_edits)))
        .withColumn("shift", explode(shifts))
        .select(
            *forms.columns,
            xxhash64(target_length, index, segment).alias("piece"),
            ((target_length == length) & (shift == 0)).alias("is_own"),
        )
    )


def _deletion_variants(forms: DataFrame) -> DataFrame:
    """Generate extra blocking keys from each form with at most one character deleted.

    These are not required for correctness. They let a variant of another misspelling be grouped in the first
    pass even when it is too distant from any frequent form.
    """
    position = col("at")
    variant = overlay("form", lit(""), position, 1)
    exploded = forms.withColumn("at", explode(sequence(lit(1), F.length("form") + 1)))
    return exploded.select(
        *forms.columns, xxhash64(variant).alias("piece"), lit(False).alias("is_own")
    )


def _links_to_leaders(keyed_forms: DataFrame) -> DataFrame:
    leaders = (
        keyed_forms.groupBy("piece")
        .agg(
            F.max(struct("uses", "form"))["form"].alias("leader"),
            count("*").alias("holders"),
        )
        .where(col("holders") > 1)
    )
    pairs = lookup_join(keyed_forms, leaders, ["piece"], "inner").select(
        "form", "leader"
    )
    return pairs.where(_within_edit_distance("form", "leader"))


def _links_between_groups(members: DataFrame) -> DataFrame:
    """Find cross-group edges missed by the first pass, skipping pairs within each block's largest group."""
    largest_groups = (
        members.groupBy("piece", "group")
        .count()
        .groupBy("piece")
        .agg(max_by("group", "count").alias("largest"), count("*").alias("groups"))
        .where(col("groups") > 1)
    )
    candidates = lookup_join(members, largest_groups, ["piece"], "inner")
    candidates = materialize(
        candidates.withColumn("in_largest", col("group") == col("largest"))
    )
    join_flags = when(col("in_largest"), lit([False])).otherwise(lit([False, True]))
    segment_index = candidates.where("is_own").select(
        "piece",
        explode(join_flags).alias("in_largest"),
        struct("group", "form").alias("other"),
    )
    pairs = salted_join(
        candidates.select("piece", "in_largest", "group", "form"),
        segment_index,
        ["piece", "in_largest"],
    )
    is_cross_group = col("group") != col("other.group")
    return pairs.where(
        is_cross_group & _within_edit_distance("form", "other.form")
    ).select("group", "other.group")


def cluster_spellings(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct spelling with its ``row_count`` and ``category``, its cluster's most frequent spelling."""
    counts = (
        df.where(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    spellings = materialize(counts.withColumn("form", normalize_spelling(col(column))))
    by_form = spellings.repartition(
        get_shuffle_partitions(df.sparkSession), "form"
    ).groupBy("form")
    forms = by_form.agg(F.sum("row_count").alias("uses"))
    keyed_forms = materialize(_blocking_keys(forms).union(_deletion_variants(forms)))
    groups = connected_components(_links_to_leaders(keyed_forms))

    def with_group(table: DataFrame) -> DataFrame:
        return relabel(table.withColumn("group", col("form")), "group", groups)

    merged_groups = connected_components(_links_between_groups(with_group(keyed_forms)))
    grouped = relabel(with_group(spellings), "group", merged_groups)
    categories = grouped.groupBy("group").agg(
        min_by(column, struct(-col("row_count"), column)).alias("category"),
        count("*").alias("category_spellings"),
    )
    return lookup_join(grouped, categories, ["group"]).drop("form", "group")
