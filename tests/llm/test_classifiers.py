"""Test the toxicity chain and quality classifier on held-out rows. Small corpora are synthetic."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from ordermart.llm import toxicity
from ordermart.llm.learning import (
    SparseMatrix,
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
)
from ordermart.llm.quality import fit_compression_classifier
from ordermart.llm.queries import quality_report, toxicity_report
from ordermart.sources.catalog import read_table
from tests.llm.support import documents, generate_text
from tests.support import assert_rows_equal, make_df, rows_of

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "w1 w2"),
    (3, "w1 w2"),
    (3, "w1 w2"),
    (4, "w5 " * 300_000),
]


def test_logistic_regression_recovers_weights_and_ignores_nan_targets():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(20_000, 2))
    targets = (rng.random(len(dense)) < sigmoid(dense @ [2, -1] + 0.5)).astype(float)
    targets[::3] = np.nan
    features = SparseMatrix.without_columns(len(dense)).beside(dense)
    weights, intercept = fit_logistic(features, targets, penalty=0.01)
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.1)


def test_sample_respects_row_and_size_limits_without_truncating_text(spark):
    docs = documents(
        spark, [*((n, "x" * 10) for n in range(50)), (0, "x" * 10), (50, "x" * 999)]
    )
    label_rows = [*((n, 0) for n in range(1, 51)), (0, None), (1, 1), (None, 1)]
    labels = make_df(spark, "doc_id bigint, mark int", label_rows)
    assert sample_labelled_docs(docs, labels, ["mark"], 7, 10**6).count() == 7
    assert_rows_equal(
        sample_labelled_docs(docs, labels, ["mark"], 99, 900).select("text", "labels"),
        [("x" * 10, [0.0])] * 48 + [("x" * 10, [1.0])],
    )


def test_toxicity_report_has_high_recall_and_low_false_positive_rate(
    spark, large_data, tmp_path
):
    labels = read_table(spark, large_data, "labels")
    labels.where("doc_id % 5 != 0").write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_data}/documents.parquet")
    held_out_df = labels.where("doc_id % 5 = 0").selectExpr("doc_id", "toxic AS truth")
    scored_df = toxicity_report(spark, str(tmp_path)).join(held_out_df, "doc_id")
    positive_rates = dict(
        scored_df.groupBy("truth").agg(avg(col("toxic").cast("int"))).collect()
    )
    assert positive_rates[1] > 0.88 and positive_rates[0] < 0.005


def test_classifier_chain_improves_accuracy_for_sparsely_labelled_category(spark):
    rng = Random(4)
    classes = [rng.choice(["insult", "threat", "calm", "calm"]) for _ in range(1500)]
    # Put the number first so the predictive tokens do not share a stem.
    texts = [
        f"{generate_text(rng, 20)} {rng.randrange(40)}{label}" for label in classes
    ]
    # Only the first 60 rows have a `toxic` label, far too few to cover every predictive token.
    label_rows = [
        (
            n,
            int(label == "insult"),
            int(label == "threat"),
            int(label != "calm") if n < 60 else None,
        )
        for n, label in enumerate(classes[:1300])
    ]
    docs = documents(spark, enumerate(texts))
    labels = make_df(
        spark, "doc_id bigint, insult int, threat int, toxic int", label_rows
    )

    def compute_accuracy(categories: list[str]) -> float:
        chain = toxicity.fit_chain(docs, labels, categories)
        scored_df = docs.where("doc_id >= 1300").select(
            "doc_id", chain.probabilities("text")["toxic"]
        )
        return np.mean(
            [
                (score > 0.5) == (classes[n] != "calm")
                for n, score in scored_df.collect()
            ]
        )

    assert (
        compute_accuracy(["insult", "threat", "toxic"])
        > 0.93
        > 0.7
        > compute_accuracy(["toxic"])
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    # Groups of identical texts get random labels, which a model can only predict by memorising.
    group_ids = np.arange(6000) // 20
    targets = np.random.default_rng(2).integers(0, 2, 300)[group_ids].astype(float)
    word_features = SparseMatrix(np.arange(6000), group_ids, np.ones(6000), 6000, 2**20)
    upstream_probs = np.zeros((6000, 0))
    model = toxicity._fit_category_model(word_features, upstream_probs, targets, 0.2)
    train_probs = model.probability(
        word_features.times(model.word_weights), upstream_probs
    )
    oof_probs = toxicity._predict_out_of_fold(
        word_features, upstream_probs, targets, group_ids % 3, 0.2
    )
    assert (
        np.mean((train_probs > 0.5) == targets) == 1
        and np.mean((oof_probs > 0.5) == targets) < 0.6
    )


def test_quality_scores_are_accurate_and_calibrated_on_held_out_rows(spark, large_data):
    report_df = quality_report(spark, large_data)
    rows = report_df.join(read_table(spark, large_data, "labels"), "doc_id").toPandas()
    assert list(rows.held_out) == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.3)).all()
    rows = rows[rows.held_out]
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert rows.score.mean() == pytest.approx(rows.quality.mean(), abs=0.03)


def test_held_out_labels_have_no_effect_on_quality_scores(spark, small_data, tmp_path):
    flip_expr = "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    labels = read_table(spark, small_data, "labels").selectExpr("doc_id", flip_expr)
    labels.repartition(3).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    assert_rows_equal(
        quality_report(spark, str(tmp_path)), rows_of(quality_report(spark, small_data))
    )


def toxicity_score(docs, labels):
    return toxicity.fit_chain(docs, labels, ["quality", "toxic"]).probabilities("text")[
        "toxic"
    ]


def quality_score(docs, labels):
    return fit_compression_classifier(docs, labels).score("text")


@pytest.mark.parametrize("fit", [toxicity_score, quality_score])
def test_edge_case_scores_depend_only_on_text(spark, fit):
    docs = documents(spark, EDGE_CASE_ROWS)
    schema = "doc_id bigint, quality int, toxic int"
    labels = make_df(
        spark, schema, [(1, 0, None), (2, None, 0), (3, 1, 1), (4, 0, 0), (None, 1, 1)]
    )
    scores = [row[0] for row in docs.select(fit(docs, labels)).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[2] == scores[3] == scores[4]

    untrained_score = fit(docs.limit(0), labels.limit(0))
    assert rows_of(docs.select(untrained_score)) == [(0.5,)] * len(EDGE_CASE_ROWS)
    assert rows_of(docs.limit(0).select(untrained_score)) == []
