import math
import random
from collections import Counter
from statistics import mean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hazeline.llm import imatch
from hazeline.llm.__main__ import main
from tests.llm.corpora import (
    documents,
    make_df,
    sort_null_safe,
    edge_case_rows,
    random_text,
    replace_words,
)


def test_lexicon_contains_terms_within_idf_range(spark):
    rng = random.Random(1)
    texts = [
        " ".join(f"w{int(rng.paretovariate(0.7))}" for _ in range(30))
        for _ in range(99)
    ]
    doc_frequencies = Counter(word for text in texts for word in set(text.split()))
    words = [
        (word,)
        for word, count in doc_frequencies.items()
        if 1 <= math.log(100 / count) <= 3.5
    ]
    lexicon = imatch.build_lexicon(
        documents(spark, [*enumerate(texts), (None, None)]), 1, 3.5
    )
    expected = make_df(spark, words, word=pa.string()).select(F.xxhash64("word"))
    assert sorted(lexicon.collect()) == sorted(expected.collect())


def test_similarity_decreases_with_edit_size(spark):
    texts = [f"the {random_text(seed, 200)}" for seed in range(40)]
    lexicon = imatch.build_lexicon(documents(spark, list(enumerate(texts))))
    edits = [
        lambda n: texts[n],
        lambda n: ", ".join(reversed(texts[n].upper().split()[1:] * 2))
        + " unheardofword",
        lambda n: replace_words(texts[n], [5, 50]),
        lambda n: " ".join(texts[n].split()[:100] + texts[n - 1].split()[:100]),
        lambda n: texts[n - 1],
    ]
    variants_df = documents(
        spark,
        [
            (100 * kind + n, edit(n))
            for kind, edit in enumerate(edits)
            for n in range(40)
        ],
    )
    fingerprints = dict(
        imatch.compute_fingerprints(variants_df, lexicon)
        .select("doc_id", "fingerprint")
        .collect()
    )
    rows = [
        (doc_id // 100, fingerprints[doc_id % 100], fingerprint)
        for doc_id, fingerprint in fingerprints.items()
    ]
    pairs_df = make_df(spark, rows, kind=pa.int64(), a=pa.string(), b=pa.string())
    scored_rows = pairs_df.select(
        "kind", imatch.fingerprint_similarity("a", "b")
    ).collect()
    identical, reordered, lightly_edited, half_replaced, unrelated = (
        mean(v for k, v in scored_rows if k == kind) for kind in range(5)
    )
    assert (
        identical == reordered == 1
        and lightly_edited > 0.65
        and 0.03 < half_replaced < 0.3
        and unrelated < 0.01
    )


@pytest.mark.parametrize("broadcast_terms", [0, 1_000_000])
def test_edge_case_fingerprints_match_iff_texts_match(
    large_data_session, monkeypatch, broadcast_terms
):
    monkeypatch.setattr(imatch, "_MOST_BROADCAST_TERMS", broadcast_terms)
    docs_df = documents(large_data_session, edge_case_rows())
    result = imatch.compute_fingerprints(
        docs_df, imatch.build_lexicon(docs_df)
    ).collect()
    assert sort_null_safe(row[:1] for row in result) == sort_null_safe(
        row[:1] for row in set(edge_case_rows())
    )
    num_distinct_texts = len({text or "" for _, text in edge_case_rows()})
    assert (
        len({row.fingerprint for row in result})
        == len({row[1:] for row in result})
        == num_distinct_texts
    )


def test_cli_fingerprints_every_document(spark, configure, tmp_path):
    configure({"spark.sql.session.timeZone": "UTC"})
    documents(spark, [(1, "a b"), (2, "a b"), (3, "c")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["document_fingerprints", "--data", str(tmp_path), "--out", f"{tmp_path}/out"])
    original, duplicate, unrelated = (
        row.fingerprint
        for row in sorted(spark.read.parquet(f"{tmp_path}/out").collect())
    )
    assert original == duplicate != unrelated


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df)).collect()
        == []
    )
