from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazeline.llm import burrows_wheeler, queries
from hazeline.llm.corpus import read_table
from hazeline.llm.substrings import remove_repeats
from tests.llm.corpora import (
    documents,
    sort_null_safe,
    edge_case_rows,
    random_text,
    sample_folder,
    replace_words,
)


def brute_force(rows, min_bytes):
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        hash(data[start : start + min_bytes])
        for _, data in encoded_rows
        for start in range(len(data) - min_bytes + 1)
    )
    for doc_id, data in encoded_rows:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_bytes + 1):
            if window_counts[hash(data[start : start + min_bytes])] > 1:
                duplicate_mask[start : start + min_bytes] = True
        num_spans = sum(
            is_duplicate for is_duplicate, _ in groupby(duplicate_mask.tolist())
        )
        yield doc_id, len(data), num_spans, np.frombuffer(data, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def outcome(result):
    return sort_null_safe(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept))
        for row in result.collect()
    )


@settings(deadline=None, database=None)
@given(st.text("ab\x00", min_size=1, max_size=80), st.integers(1, 30))
def test_lcp_array_matches_capped_common_prefix_lengths(text, limit):
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array = burrows_wheeler.suffix_array(data, limit)
    suffixes = [(text * 32)[start : start + limit] for start in suffix_array]
    assert suffixes == sorted(suffixes)
    expected = [0, *(len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:]))]
    assert burrows_wheeler.lcp_array(data[suffix_array - 1], limit).tolist() == expected


def test_spans_are_exact_at_minimum_length(spark):
    rows = [
        (1, "<abcde>"),
        (2, "[abcde]"),
        (3, "(vwxy)"),
        (4, "{vwxy}"),
        (5, "12"),
        (6, "345"),
        (7, "12345"),
    ]
    rows += [(8, "qqqqqq"), (9, "rrrrr"), (10, "ABCDEFGHIJ"), (11, "FGHIJ-ABCDE")]
    result = {
        row.doc_id: row
        for row in remove_repeats(documents(spark, rows), min_bytes=5).collect()
    }
    assert {
        doc_id: list(map(tuple, row.spans))
        for doc_id, row in result.items()
        if row.spans
    } == {
        1: [(1, 6)],
        2: [(1, 6)],
        8: [(0, 6)],
        10: [(0, 10)],
        11: [(0, 5), (6, 11)],
    }
    assert result[1].kept == b"<>"


@pytest.mark.parametrize("shard_pieces", [4096, 3])
def test_edge_cases_and_skewed_anchors_match_brute_force(
    large_data_session, shard_pieces
):
    passage = random_text(1, 120)
    rows = [
        (n, f"{random_text(n + 10, n)} {replace_words(passage, [3 * n], n)}")
        for n in range(40)
    ]
    rows += (
        [(100 + n, passage[:200]) for n in range(10)]
        + [(200, "ab" * 200), (201, "é" * 45)]
        + edge_case_rows()
    )
    result = remove_repeats(
        documents(large_data_session, rows), min_bytes=90, shard_pieces=shard_pieces
    )
    assert outcome(result) == sort_null_safe(brute_force(rows, 90))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_repeated_substrings_query_matches_brute_force(spark):
    rows = (
        read_table(spark, sample_folder("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, num_bytes, num_bytes - len(retained_bytes), num_spans)
        for doc_id, num_bytes, num_spans, retained_bytes in brute_force(rows, 400)
    ]
    result = queries.repeated_substrings(spark, sample_folder("sf0.001")).drop(
        "kept_sha256"
    )
    assert sort_null_safe(result.collect()) == sort_null_safe(expected)
