"""Tests for the quality model on held-out documents. The low-quality texts here are synthetic."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from txnwatch.llm.quality import (
    QualityModel,
    score_quality,
    filter_by_quality,
    train_quality_model,
)
from txnwatch.llm.tables import DOCUMENTS, LABELS


def test_predicts_held_out_sample_labels(spark, data_root):
    corpus, labels = (
        table_def.read(spark, f"{data_root}/sf0.1") for table_def in (DOCUMENTS, LABELS)
    )
    model = train_quality_model(corpus, labels.where("doc_id % 2 = 0"), max_rows=1_500)
    holdout = score_quality(corpus, model).join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    )
    scored = holdout.where("NOT base_failed").toPandas()
    assert scored["kept"][scored["quality"] == 1].mean() > 0.995
    assert scored["kept"][scored["quality"] == 0].mean() < 0.05


def test_probabilities_are_calibrated(spark):
    texts = [prose(n).replace(" ", " | " if n % 2 else " ") for n in range(3000)]
    positive_rate = np.where(np.arange(3000) % 2, 0.3, 0.9)
    is_positive = np.random.default_rng(0).random(3000) < positive_rate
    labels = table(spark, LABELS, enumerate(is_positive[:2400].astype(int).tolist()))
    corpus = documents(spark, texts)
    holdout = score_quality(
        corpus.where("doc_id >= 2400"), train_quality_model(corpus, labels)
    )
    means = holdout.groupBy(holdout.doc_id % 2).avg("probability")
    assert dict(means.collect()) == pytest.approx({0: 0.9, 1: 0.3}, abs=0.06)


@pytest.mark.parametrize(
    "labels, kept",
    [([], True), ([(0, None), (1, 0), (1, 1)], True), ([(0, 0), (1, 0)], False)],
)
def test_model_is_constant_without_both_classes(spark, labels, kept):
    corpus = documents(spark, map(prose, range(3)))
    model = train_quality_model(corpus, table(spark, LABELS, labels))
    assert [row.kept for row in score_quality(corpus, model).collect()] == [kept] * 3


def test_rules_evaluate_full_text_and_leave_rows_unchanged(spark):
    repeated = prose(9, 15)
    at_limit = f"{repeated} {prose(3, 70)} {repeated}"
    passing = [
        (0, at_limit),
        (0, at_limit),
        (None, prose(1, 20)),
        (1, prose(2, 300_000)),
    ]
    failing = [
        (2, None),
        (3, ""),
        (4, prose(1, 19)),
        (5, f"{repeated} {prose(3, 69)} {repeated}"),
    ]
    corpus = with_conflicting_columns(table(spark, DOCUMENTS, passing + failing))
    model = QualityModel.constant(0.9)

    scored = collect_by_id(score_quality(corpus, model))
    assert (scored[0].n_words, scored[0].n_repeat_words, scored[1].n_words) == (
        100,
        30,
        300_000,
    )
    expected = with_conflicting_columns(table(spark, DOCUMENTS, passing))
    assert_same_rows(filter_by_quality(corpus, model), expected)
