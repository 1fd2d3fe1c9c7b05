"""Tests for the rule ensemble's held-out accuracy and parity between Spark and NumPy scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barwright.llm import rule_fit
from barwright.llm.quality_model import (
    STATISTICS,
    RuleEnsemble,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
)


def generate_text(seed):
    """Generate prose, deliberately corrupted for three out of every ten seeds."""
    words = generate_prose(seed, 20 + seed % 90).split()
    corrupted_texts = (
        "!! ".join(words).upper(),
        "### ".join(words),
        " ".join(words[:1] * len(words)),
    )
    return corrupted_texts[seed % 10] if seed % 10 < 3 else " ".join(words)


def make_labels_df(spark, labels):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    rows = [dict(zip(schema.names, label)) for label in labels]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def test_small_ensemble_classifies_held_out_documents(spark):
    rows = [(doc_id, generate_text(doc_id)) for doc_id in range(600)]
    edge_case_rows = [
        (1_000 + index, text)
        for index, text in enumerate([*ODD_TEXTS, generate_prose(0, 30_000)])
    ]
    docs_df = make_documents_df(
        spark, [*rows, *rows[:5], *edge_case_rows, (None, generate_prose(1))]
    )
    labels = [(doc_id, int(doc_id % 10 >= 3)) for doc_id in range(400)]
    labels += [*labels[:5], (None, 1), (401, None), (402, 7), (5_000, 0), (1_000, 0)]
    model = fit_quality_model(docs_df, make_labels_df(spark, labels), sample_size=300)
    scored = collect_by_id(score_quality(docs_df, model))

    is_correct = [
        scored[doc_id].predicted == (doc_id % 10 >= 3) for doc_id in range(400, 600)
    ]
    assert np.mean(is_correct) >= 0.98
    assert 0 < len(model.rules) == len(model.describe()) <= 12
    assert all(
        0 < row.score < 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    assert scored[1_000].score == scored[1_001].score
    assert_extra_columns_preserved(scored[None], "score")


def test_text_statistics_match_hand_computed_values(spark):
    stats = (
        spark.range(1)
        .select(text_statistics(F.lit("Éa 1#!\nÉa 1#!\n\nend.")))
        .first()[0]
    )
    assert tuple(stats) == pytest.approx(
        (5, 14 / 5, 3 / 5, 5 / 3, 2 / 3, 2 / 14, 2 / 14, 2 / 14, 2 / 5, 1 / 5)
    )


def test_compiled_rules_match_numpy_evaluation(spark):
    features = (
        np.random.default_rng(0).integers(0, 9, (400, len(STATISTICS))).astype(float)
    )
    labels = ((features[:, 0] > 4) & (features[:, 3] <= 5)).astype(float)
    rules = rule_fit.generate_candidate_rules(features, labels)
    assert any((rule_fit.holds(rule, features) == labels).all() for rule in rules)

    model = RuleEnsemble(
        -0.5, [(rule, 0.1 * index - 1) for index, rule in enumerate(rules[:20])]
    )
    features_df = spark.createDataFrame(pa.table(dict(zip(STATISTICS, features.T))))
    margins = (
        sum(weight * rule_fit.holds(rule, features) for rule, weight in model.rules)
        - 0.5
    )
    scores = [
        row[0] for row in features_df.select(model.probability(F.struct("*"))).collect()
    ]
    assert scores == pytest.approx(1 / (1 + np.exp(-margins)))


def test_lasso_converges_and_drops_noise_features():
    rng = np.random.default_rng(0)
    design = rng.random((4_000, 30)) < 0.4
    labels = (rng.random(4_000) < rule_fit.sigmoid(design[:, :2] @ [2.0, -3.0])).astype(
        float
    )
    intercept, weights = rule_fit.fit_lasso_logistic(design, labels, np.full(30, 0.015))

    gradient = (
        (rule_fit.sigmoid(intercept + design @ weights) - labels) @ design / len(labels)
    )
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([-0.015, 0.015], abs=1e-4)
    assert np.abs(gradient[2:]).max() < 0.015


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(0, 1), (1, 1)], 2.5 / 3)])
def test_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    docs_df = make_documents_df(spark, [(0, "some text"), (1, None)])
    model = fit_quality_model(docs_df, make_labels_df(spark, labels))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 2)


def test_empty_input_returns_no_rows(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        score_quality(
            docs_df, fit_quality_model(docs_df, make_labels_df(spark, [(0, 1)]))
        ).count()
        == 0
    )
