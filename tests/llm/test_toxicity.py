import random

import numpy as np
import pyarrow as pa
import pytest

from hazeline.llm import queries, toxicity
from hazeline.llm.corpus import read_table
from hazeline.llm.factorization import FactorizationMachine
from tests.llm.corpora import (
    documents,
    make_df,
    edge_case_rows,
    random_text,
    sample_folder,
)


def make_labels_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        rng.random(4), rng.normal(size=1), rng.normal(size=4), rng.normal(size=(4, 2))
    )
    features = np.array([0, 1, 3, 1, 2])
    example_indices = np.array([0, 0, 0, 2, 2])
    labels = np.array([1, 0, 0])

    def compute_log_loss():
        return -np.log(
            np.abs(1 - labels - model.probabilities(features, example_indices, 3))
        ).sum()

    for name, gradient in model.gradients(features, example_indices, labels).items():
        for index in np.ndindex(gradient.shape):
            loss_before = compute_log_loss()
            getattr(model, name)[index] += 1e-7
            assert (compute_log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_feature_interactions_that_are_not_linearly_separable(spark):
    # The insults and groups are fictional. Each insult is toxic only when it co-occurs with its matching group.
    insults = ["blarg", "snerk", ""]
    groups = ["elves", "orcs", ""]
    rng = random.Random(1)
    index_pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(1500)]
    docs_df = documents(
        spark,
        [
            (n, f"{insults[i]} {random_text(n, 8)} {groups[g]}")
            for n, (i, g) in enumerate(index_pairs)
        ],
    )
    labels = [int(i == g < 2) for i, g in index_pairs]

    def compute_held_out_accuracy(rank):
        model = toxicity.train(
            docs_df, make_labels_df(spark, list(enumerate(labels[:1000]))), rank=rank
        )
        scored_rows = toxicity.score_documents(
            docs_df.filter("doc_id >= 1000"), model
        ).collect()
        return np.mean(
            [
                (score >= toxicity.THRESHOLD) == labels[doc_id]
                for doc_id, score in scored_rows
            ]
        )

    assert compute_held_out_accuracy(rank=8) > 0.99
    assert compute_held_out_accuracy(rank=0) < 0.92


def test_multiple_unseen_forms_of_stem_score_higher_than_single_form(spark):
    # "blarg" is a fictional stem. Each of its forms occurs in only one document.
    labels = [int(n % 3 == 2) for n in range(400)]
    rows = [
        (
            n,
            " ".join(
                [
                    random_text(n, 15),
                    *(f"blarg{form}x{n}" for form in range(n, n + n % 3)),
                ]
            ),
        )
        for n in range(400)
    ]
    docs_df = documents(spark, rows)
    model = toxicity.train(
        docs_df, make_labels_df(spark, list(enumerate(labels[:300])))
    )
    scored_rows = toxicity.score_documents(
        docs_df.filter("doc_id >= 300"), model
    ).collect()
    assert [
        int(score >= toxicity.THRESHOLD) for _, score in sorted(scored_rows)
    ] == labels[300:]


def test_scoring_handles_edge_case_rows_and_labels(spark):
    # "blarg" is a fictional insult.
    rows = [
        (n, random_text(n, 20) + " BLARG!" * (n % 4 == 0)) for n in range(80)
    ] + edge_case_rows()
    labels = [(n, int(n % 4 == 0)) for n in range(60)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9000, 0),
        (777, 1),
    ]
    docs_df = documents(spark, rows)
    model = toxicity.train(docs_df, make_labels_df(spark, labels), max_examples=50)
    scored_rows = toxicity.score_documents(docs_df, model).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {
        row.doc_id for row in scored_rows if row.score >= toxicity.THRESHOLD
    } == set(range(0, 80, 4))
    non_toxic_df = toxicity.drop_toxic(docs_df, model)
    assert (
        non_toxic_df.columns == docs_df.columns
        and non_toxic_df.count() == len(rows) - 20
    )


def test_empty_training_set_predicts_non_toxic(spark):
    model = toxicity.train(documents(spark, []), make_labels_df(spark, []))
    assert toxicity.score_documents(documents(spark, []), model).collect() == []
    assert (
        toxicity.score_documents(documents(spark, [(1, "text")]), model).first().score
        < 0.01
    )


def test_toxicity_scores_query_meets_f1_target_on_held_out_labels(spark):
    held_out_df = queries.toxicity_scores(spark, sample_folder("sf0.1")).filter(
        "held_out"
    )
    rows = held_out_df.join(
        read_table(spark, sample_folder("sf0.1"), "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    f1_score = 2 * true_positives / sum(row.toxic + row.predicted for row in rows)
    assert f1_score >= 0.95
