import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import queries
from hazeline.llm.corpus import read_table
from hazeline.llm.divide_skip import InvertedList, divide_skip, merge_skip
from hazeline.llm.jaccard import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm.corpora import (
    documents,
    find_connected_components,
    sort_null_safe,
    edge_case_rows,
    random_text,
    sample_folder,
    replace_words,
)


def brute_force(rows, size, threshold_percent):
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized_docs
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    for index, component in find_connected_components(range(len(rows)), edges).items():
        doc_ids = [
            rows[member][0] for member in component if rows[member][0] is not None
        ]
        yield rows[index][0], len(shingle_sets[index]), min(doc_ids, default=None)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 25)), st.integers(1, 40)), max_size=12),
    st.integers(1, 150),
)
def test_merge_skip_and_divide_skip_return_exactly_the_sets_meeting_threshold(
    postings, threshold
):
    inverted_lists = [
        InvertedList(sorted(set_ids), weight) for set_ids, weight in postings
    ]
    weights = sum(
        (Counter(dict.fromkeys(set_ids, weight)) for set_ids, weight in postings),
        Counter(),
    )
    expected = sorted(entry for entry in weights.items() if entry[1] >= threshold)
    assert (
        list(merge_skip(inverted_lists, threshold))
        == list(divide_skip(inverted_lists, threshold))
        == expected
    )


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 23).split()
    rows = [
        (5, " ".join(words)),
        (3, "\t".join(words[:20])),
        (1, " ".join(words[4:])),
        (7, "A b"),
        (8, "a\nB "),
    ]
    result = find_similar_groups(
        documents(spark, rows + [(9, "É"), (10, "é")]), shingle_words=4, similarity=0.85
    )
    expected = [
        (1, 16, 1),
        (3, 17, 3),
        (5, 20, 3),
        (7, 1, 7),
        (8, 1, 7),
        (9, 1, 9),
        (10, 1, 10),
    ]
    assert sorted(map(tuple, result.collect())) == expected


@pytest.mark.parametrize("chunk_members", [1024, 8])
def test_chains_dense_clusters_and_edge_cases_match_brute_force(
    large_data_session, chunk_members
):
    rng = random.Random(1)
    base_text = random_text(2, 150)
    chain_words = random_text(3, 400).split()
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 5)), n)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(8, 60))) for _ in range(80)]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *edge_case_rows(), (None, base_text)]
    result = find_similar_groups(
        documents(large_data_session, rows), chunk_members=chunk_members
    )
    assert sort_null_safe(result.collect()) == sort_null_safe(brute_force(rows, 5, 80))


@pytest.mark.parametrize("chunk_members", [1024, 8])
def test_pairs_and_neighbor_counts_match_brute_force(large_data_session, chunk_members):
    rng = random.Random(2)
    base_text = random_text(2, 150)
    texts = [
        replace_words(base_text, rng.sample(range(150), rng.randint(0, 4)), n)
        for n in range(50)
    ]
    rows = [*enumerate(texts), *edge_case_rows(), (None, replace_words(base_text, [0]))]
    tokenized_docs = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        frozenset(
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        )
        for words in tokenized_docs
    ]
    canonical_ids = {
        shingles: row[0]
        for row, shingles in reversed(list(zip(rows, shingle_sets)))
        if shingles
    }

    def is_similar(a, b):
        return bool(a) and 5 * len(a & b) >= 4 * len(a | b)

    sorted_sets = sorted(
        canonical_ids,
        key=lambda shingles: (
            canonical_ids[shingles] is None,
            canonical_ids[shingles] or 0,
        ),
    )
    result = find_similar_pairs(
        documents(large_data_session, rows), chunk_members=chunk_members
    )
    assert sort_null_safe(result.pairs.collect()) == sort_null_safe(
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b))
        for a, b in combinations(sorted_sets, 2)
        if is_similar(a, b)
    )
    assert sort_null_safe(result.members.collect()) == sort_null_safe(
        (
            doc_id,
            len(shingles),
            canonical_ids.get(shingles, doc_id),
            sum(is_similar(shingles, other) for other in shingle_sets) - bool(shingles),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    )


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = random_text(4, 200)
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, replace_words(text, [7])),
            (None, text),
            (4, random_text(5, 9)),
            (5, ""),
            (6, ""),
        ],
    )
    assert sorted(drop_near_duplicates(docs_df).collect()) == sorted(
        docs_df.filter("doc_id != 3").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []
    assert [df.collect() for df in find_similar_pairs(documents(spark, []))] == [[], []]


def test_near_duplicate_groups_query_matches_brute_force(spark):
    rows = (
        read_table(spark, sample_folder("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.near_duplicate_groups(spark, sample_folder("sf0.001"))
    assert sort_null_safe(result.collect()) == sort_null_safe(brute_force(rows, 4, 85))
