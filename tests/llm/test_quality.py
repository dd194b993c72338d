"""Tests for the quality classifier. Low-quality examples are generated by corrupting synthetic text."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import jobs
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.logistic import sigmoid
from tallyhouse.llm.quality import (
    minimise_risk,
    quality_score,
    train_quality_model,
    add_signal_levels,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.data import sample_dir, to_tuples

CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    " | ".join,
    lambda words: " ".join(words[:4] * 20),
    lambda words: " ".join(f"{word}{i}" for i, word in enumerate(words)),
]


def generate_mixed_quality_texts(count, good_share):
    rng = random.Random(19)
    good_flags = [rng.random() < good_share for _ in range(count)]
    texts = [generate_text(rng, rng.randint(30, 200)) for _ in good_flags]
    return [
        text if is_good else rng.choice(CORRUPTIONS)(text.split())
        for text, is_good in zip(texts, good_flags)
    ], good_flags


@pytest.mark.parametrize("good_share", [0.3, 0.85])
def test_estimates_prior_and_detects_low_quality_without_negative_labels(
    spark, good_share
):
    texts, good_flags = generate_mixed_quality_texts(1500, good_share)
    features_df = add_signal_levels(with_conflicting_columns(documents(spark, texts)))
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in range(0, 1500, 3) if good_flags[doc_id]] * 2,
        "doc_id long",
    )
    model = train_quality_model(features_df, positives_df)
    assert model.prior == pytest.approx(np.mean(good_flags), abs=0.04)
    scores = to_tuples(features_df.select("doc_id", quality_score(model)))
    assert (
        np.mean([(score >= 0.5) == good_flags[doc_id] for doc_id, score in scores])
        > 0.98
    )


def test_negative_class_risk_is_not_driven_below_zero():
    # Positives are overrepresented in the first feature bucket, so the unbiased risk alone rewards overfitting it.
    features = np.column_stack([np.ones(3), np.eye(3)])
    positives = np.array([700.0, 300, 0])
    unlabelled = np.array([400.0, 400, 200])
    margins = features @ minimise_risk(features, positives, unlabelled, prior=0.8)
    assert (unlabelled - 0.8 * positives) @ sigmoid(margins) / 1000 > -0.05
    assert list(sigmoid(margins) > 0.5) == [True, True, False]


def test_classifies_held_out_sample_documents_accurately(spark):
    corpus_dir = sample_dir("sf0.1")
    predictions_df = (
        jobs.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(read_table(spark, corpus_dir, "labels"), "doc_id")
    )
    positive_rate_by_label = dict(
        predictions_df.groupBy("quality").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.98 and positive_rate_by_label[0] < 0.05


def test_negative_and_held_out_labels_do_not_affect_scores(spark, tmp_path):
    texts, good_flags = generate_mixed_quality_texts(200, 0.8)
    labels = [(doc_id, int(is_good), 0) for doc_id, is_good in enumerate(good_flags)]
    baseline = sorted(
        jobs.quality_scores(
            spark, write_corpus(tmp_path / "a", texts, labels=labels)
        ).collect()
    )
    positive_train_labels = [
        labels[row.doc_id]
        for row in baseline
        if good_flags[row.doc_id] and not row.held_out
    ]
    assert (
        sorted(
            jobs.quality_scores(
                spark, write_corpus(tmp_path / "b", texts, labels=positive_train_labels)
            ).collect()
        )
        == baseline
    )


def test_scores_are_neutral_without_positive_labels(spark, tmp_path):
    scores_df = jobs.quality_scores(
        spark,
        write_corpus(
            tmp_path, [*EDGE_CASE_TEXTS, generate_text(random.Random(20), 100_000)]
        ),
    )
    assert set(to_tuples(scores_df, "score predicted")) == {(0.5, 1)}
