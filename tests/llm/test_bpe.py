import os
import random
from hashlib import sha256

import pyarrow as pa
import pytest

from hazeline.llm import bpe, queries
from hazeline.llm.corpus import read_table
from tests.llm.corpora import (
    documents,
    make_df,
    sort_null_safe,
    edge_case_rows,
    sample_folder,
)

# Characters and tokens that are edge cases for pre-tokenization and normalization.
EDGE_CASE_CHARS = [*"aZéÿß×÷İΣς.,'s1 \t\n\x0b\x1c\x85\xa0\u2003\u0301\u030cJ한😀<|>"]
EDGE_CASE_CHARS += ["<|endoftext|>", "<|ENDOFTEXT|>", "'ll"]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer()


@pytest.mark.parametrize("broadcast_words", [0, 30, 400_000])
def test_encode_and_decode_match_reference_tokenizer(
    spark, configure, tokenizer, broadcast_words
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
        }
    )
    rng = random.Random(1)
    rows = [
        (n, "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(1, 40))))
        for n in range(800)
    ] + edge_case_rows()
    encoded_rows = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, token_ids, tokenizer.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in encoded_rows
    ]
    result = bpe.decode(
        bpe.encode(documents(spark, rows), tokenizer, broadcast_words), tokenizer
    )
    assert sort_null_safe(result.collect()) == sort_null_safe(expected)


def test_each_distinct_word_is_encoded_once(spark, tokenizer):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be, to\nbe"), (2, "be")]), tokenizer
    )
    assert sorted(map(tuple, words_df.select("word", "count").collect())) == [
        (",", 1),
        ("be", 3),
        ("to", 2),
    ]


def test_decode_skips_unknown_and_null_ids(spark, tokenizer):
    rows = [(1, [0, 999_999, None, 1]), (2, None), (3, [])]
    encoded_df = make_df(spark, rows, doc_id=pa.int64(), ids=pa.list_(pa.int32()))
    assert sorted(
        map(tuple, bpe.decode(encoded_df, tokenizer).drop("ids").collect())
    ) == [(1, '! "'), (2, ""), (3, "")]


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_token_digests_query_matches_reference_tokenizer(spark, tokenizer):
    def build_expected_row(doc_id, text):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, token_ids)), tokenizer.decode(
            token_ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(token_ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = (
        read_table(spark, sample_folder("sf0.001"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.token_digests(spark, sample_folder("sf0.001"))
    assert sort_null_safe(result.collect()) == sort_null_safe(
        build_expected_row(*row) for row in rows
    )
