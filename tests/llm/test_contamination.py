import random
from itertools import combinations

import pyarrow as pa
import pytest

from hazeline.llm.contamination import (
    OverlapRule,
    drop_contaminated,
    build_contamination_report,
    find_short_items,
)
from tests.llm.corpora import (
    documents,
    make_df,
    sort_null_safe,
    edge_case_rows,
    random_text,
    replace_words,
)


def benchmark(spark, rows):
    return make_df(spark, rows, item_id=pa.int64(), text=pa.string())


def brute_force(rows, items, rule):
    for doc_id, text in rows:
        words, matched_ids, covered = text.split(), set(), set()
        for item_id, item_words in (
            (item_id, item_text.split()) for item_id, item_text in items
        ):
            size = min(len(item_words), rule.window)
            max_substitutions = (
                rule.substitutions
                if size == rule.window
                else 1 if size >= rule.min_words else -1
            )
            for doc_start in range(len(words) - size + 1):
                for item_start in range(len(item_words) - size + 1):
                    if (
                        sum(
                            a != b
                            for a, b in zip(
                                words[doc_start : doc_start + size],
                                item_words[item_start:],
                            )
                        )
                        <= max_substitutions
                    ):
                        matched_ids.add(item_id)
                        covered.update(range(doc_start, doc_start + size))
        yield doc_id, bool(matched_ids), sorted(matched_ids), len(covered)


def test_match_allows_at_most_two_substitutions(spark):
    item = random_text(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs_df = documents(
        spark,
        [
            (n, f"before {replace_words(item, positions)} after")
            for n, positions in enumerate(substitutions)
        ],
    )
    flagged_rows = (
        build_contamination_report(docs_df, benchmark(spark, [(7, item)]))
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id for row in flagged_rows} == {
        n for n, positions in enumerate(substitutions) if len(positions) <= 2
    }
    assert {(*row.item_ids, row.leaked_words) for row in flagged_rows} == {(7, 13)}


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(window=9, substitutions=1)]
)
def test_short_item_match_allows_at_most_one_substitution(spark, rule):
    items = {
        size: random_text(size, size) for size in range(rule.min_words, rule.window)
    }
    substitutions = [
        (size, positions)
        for size in items
        for count in range(3)
        for positions in combinations(range(size), count)
    ]
    rows = [
        (n, f"before {replace_words(items[size], positions)} after")
        for n, (size, positions) in enumerate(substitutions)
    ]
    flagged_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, list(items.items())), rule
    ).filter("contaminated")
    expected = [
        (n, True, [size], size)
        for n, (size, positions) in enumerate(substitutions)
        if len(positions) <= 1
    ]
    assert sort_null_safe(flagged_df.collect()) == sort_null_safe(expected)


def test_reports_items_below_min_words(spark, caplog):
    items_df = benchmark(
        spark,
        [(1, random_text(1, 8)), (2, random_text(2, 7)), (3, "one"), (None, None)],
    )
    assert sort_null_safe(find_short_items(items_df).collect()) == [
        (2, 7),
        (3, 1),
        (None, 0),
    ]
    drop_contaminated(documents(spark, []), items_df)
    assert "under 8 words: 3" in caplog.text


@pytest.mark.parametrize(
    "rule", [OverlapRule(), OverlapRule(window=10, substitutions=1, min_words=7)]
)
def test_small_vocabulary_texts_match_brute_force(large_data_session, rule):
    rng = random.Random(2)
    texts = [(n, " ".join(rng.choices("ab", k=rng.randint(4, 24)))) for n in range(162)]
    rows, items = texts[:150], texts[150:]
    result = build_contamination_report(
        documents(large_data_session, rows), benchmark(large_data_session, items), rule
    )
    assert sort_null_safe(result.collect()) == sort_null_safe(
        brute_force(rows, items, rule)
    )


def test_drops_only_contaminated_documents_ignoring_case_and_punctuation(spark):
    item = random_text(3, 20)
    halves = [(2, " ".join(item.split()[:10])), (3, " ".join(item.split()[10:]))]
    docs_df = documents(
        spark, [(1, item.upper().replace(" ", ",\n")), *halves, *edge_case_rows()]
    )
    clean_df = drop_contaminated(
        docs_df,
        benchmark(spark, [(None, item), (None, item), (2, None), (3, ""), (4, "one")]),
    )
    assert clean_df.columns == docs_df.columns
    assert sort_null_safe(
        clean_df.select("doc_id", "text").collect()
    ) == sort_null_safe(halves + edge_case_rows())


def test_empty_inputs_report_no_contamination(spark):
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, [(1, random_text(1, 20))])
        ).collect()
        == []
    )
    result = build_contamination_report(
        documents(spark, edge_case_rows()), benchmark(spark, [])
    )
    assert sort_null_safe(result.collect()) == sort_null_safe(
        (doc_id, False, [], 0) for doc_id, _ in edge_case_rows()
    )
