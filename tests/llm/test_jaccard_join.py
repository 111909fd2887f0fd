import random
from itertools import combinations

import pytest

from finloom.llm import jaccard_join, queries
from finloom.llm.jaccard_join import (
    ShingleIndex,
    drop_near_duplicates,
    similar_groups,
    similar_pairs,
)
from finloom.llm.shingle_sets import Similarity
from finloom.operators.components import connected_components
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text
from tests.support import assert_matches_sql, assert_rows_equal, rows


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_jaccard_join(records, similarity):
    """Return the minimum doc ID per shingle set and the pairs of distinct sets that meet the threshold."""
    min_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in records if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_ids[shingles(text, similarity.words)] = doc_id
    min_doc_ids.pop(frozenset(), None)
    return min_doc_ids, [
        (a, b)
        for a, b in combinations(min_doc_ids, 2)
        if 100 * len(a & b) >= similarity.percent * len(a | b)
    ]


def make_shingle_text(start, stop, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, stop + 4))


def generate_near_duplicates(seed):
    """Generate clusters in which each text is a small edit of an earlier one, so many pairs are near the threshold."""
    rng = random.Random(seed)
    texts = []
    footer = generate_text(999, 12)
    for cluster_id in range(25):
        variants = [
            generate_text(100 + cluster_id, rng.choice([3, 8, 20, 60, 150])).split()
        ]
        for _ in range(rng.choice([1, 3, 10, 60])):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(1, 3)):
                position = rng.randint(0, len(words))
                words[position : position + rng.choice([0, 1, 1, 4])] = rng.choice(
                    [[], ["new"], [f"own{rng.random()}"]]
                )
            variants.append(words)
        texts += [
            " ".join(words) + f" {footer}" * (rng.random() < 0.4) for words in variants
        ]
    rng.shuffle(texts)
    # Add a pair with Jaccard similarity of exactly 0.75, a pair just below it, and a chain of transitive matches.
    texts += [
        make_shingle_text(0, 75),
        make_shingle_text(0, 100),
        make_shingle_text(0, 74, "v"),
        make_shingle_text(0, 100, "v"),
        *(make_shingle_text(start, start + 70, "c") for start in range(0, 200, 10)),
    ]
    return list(enumerate(texts, 1_000))


@pytest.mark.parametrize("similarity", [Similarity(), Similarity(words=2, percent=60)])
def test_similar_groups_match_brute_force(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard_join, "POSTINGS_PER_STAR", 8)
    records = make_edge_case_rows() + generate_near_duplicates(similarity.percent)
    group_ids, edges = brute_force_jaccard_join(records, similarity)
    while unmerged_edges := [(a, b) for a, b in edges if group_ids[a] != group_ids[b]]:
        for a, b in unmerged_edges:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    doc_shingles = [
        (doc_id, shingles(text, similarity.words)) for doc_id, text in records
    ]
    expected = [
        (
            doc_id,
            len(shingle_set),
            None if doc_id is None else group_ids.get(shingle_set, doc_id),
        )
        for doc_id, shingle_set in doc_shingles
    ]
    assert_rows_equal(
        similar_groups(make_documents_df(spark, records), similarity), expected
    )


def test_similar_pairs_match_brute_force(spark):
    records = make_edge_case_rows() + generate_near_duplicates(1)
    min_doc_ids, edges = brute_force_jaccard_join(records, Similarity())
    pairs_df, members_df = similar_pairs(make_documents_df(spark, records))
    assert_rows_equal(
        pairs_df,
        [
            (*sorted([min_doc_ids[a], min_doc_ids[b]]), len(a & b) / len(a | b))
            for a, b in edges
        ],
    )
    assert_rows_equal(
        members_df,
        [
            (doc_id, min_doc_ids[shingles(text)])
            for doc_id, text in records
            if doc_id is not None and shingles(text)
        ],
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark):
    records = [(i, f"{make_shingle_text(0, 80)} own{i}") for i in range(400)] + [
        (i, make_shingle_text(0, 80)) for i in range(400, 700)
    ]
    index = ShingleIndex.build(make_documents_df(spark, records), Similarity())
    components_df = connected_components(
        index.links(index.star_pairs()).drop("jaccard")
    )
    assert index.star_pairs().count() == 400
    assert components_df.select("component").distinct().count() == 1
    assert index.remaining_pairs(components_df).isEmpty()


def test_additional_orderings_prune_candidates_before_verification(spark):
    # Every passage appears in many texts, so all pass the prefilter, but any two texts share at most one of five passages.
    records = [
        (
            i,
            " ".join(
                make_shingle_text(0, 40, f"{k}/{(i + k * (i // 7)) % 7}/")
                for k in range(5)
            ),
        )
        for i in range(49)
    ]
    index = ShingleIndex.build(make_documents_df(spark, records), Similarity())
    assert index.star_pairs().count() > 10
    assert index.filter_by_orders(index.star_pairs()).isEmpty()


@pytest.mark.usefixtures("without_broadcasts")
def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    expected = [
        (1, make_shingle_text(0, 90)),
        (2, None),
        (3, ""),
        (4, "twice"),
        (None, make_shingle_text(0, 90)),
        (0, "zero"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            (9, make_shingle_text(0, 100)),
            (8, make_shingle_text(0, 90).upper()),
            (4, "twice"),
            (9, make_shingle_text(0, 100)),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)


def test_rows_with_same_id_are_deduplicated_by_text(spark):
    expected = [(1, make_shingle_text(0, 90)), (5, make_shingle_text(0, 90, "own"))]
    near_duplicates = [
        (7, make_shingle_text(0, 90, "v")),
        (7, make_shingle_text(0, 95, "v")),
        (7, make_shingle_text(0, 90, "V")),
    ]
    actual = rows(
        drop_near_duplicates(
            make_documents_df(
                spark, [*expected, (5, make_shingle_text(0, 95)), *near_duplicates]
            )
        ),
        "doc_id",
        "text",
    )
    assert sorted(actual) in [[*expected, row] for row in near_duplicates]


@pytest.mark.parametrize("records", [[], [(1, None), (2, " ")]])
def test_similar_groups_handles_empty_input_and_blank_text(spark, records):
    assert sorted(rows(similar_groups(make_documents_df(spark, records)))) == [
        (doc_id, 0, doc_id) for doc_id, _ in records
    ]


def test_query_matches_reference_sql(spark, data_dir):
    statement = queries.reference_sql("near_duplicate_groups")
    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir), statement, data_dir
    )
