"""Check learning curves and feature selection against NumPy reference implementations."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tests.support import fit_reference_logistic, pairwise_auc, standardize_features
from txnrisk.columns import MODEL_FEATURES
from txnrisk.plans import features, training


@pytest.fixture(scope="module")
def parts(odd_population):
    """Return the training and validation splits, keeping only rows with valid labels."""
    pdf = odd_population.toPandas().sort_values("row_id")
    n_holdout = math.ceil(len(pdf) / 5)
    return [
        split[split.is_fraud.isin([0, 1])]
        for split in (pdf[:-n_holdout], pdf[-n_holdout:])
    ]


def margins(train, pdf, col_indices=slice(None)):
    weights = fit_reference_logistic(
        standardize_features(train)[:, col_indices], train.is_fraud
    )
    return (
        standardize_features(pdf, fitted_on=train)[:, col_indices] @ weights[:-1]
        + weights[-1]
    )


def test_learning_curve_matches_reference(spark, odd_dir, parts):
    train, validation = parts
    curve = training.learning_curve(spark, odd_dir).collect()
    assert [row.step_no for row in curve] == list(range(1, 11))
    for row in curve:
        class_groups = [group for _, group in train.groupby("is_fraud")]
        subset = pd.concat(
            group[: -(-row.step_no * len(group) // 10)] for group in class_groups
        )
        scored = [
            pdf.assign(score=margins(subset, pdf)) for pdf in (subset, validation)
        ]
        losses = [
            np.logaddexp(0, pdf.score * (1 - 2 * pdf.is_fraud)).mean() for pdf in scored
        ]
        expected = [
            len(subset),
            subset.is_fraud.sum(),
            *map(pairwise_auc, scored),
            *losses,
        ]
        assert list(row[1:]) == pytest.approx(expected, rel=2e-3)


def test_recursive_feature_elimination_drops_weakest_first(
    spark, odd_dir, parts, tmp_path
):
    train, validation = parts
    ranking = training.select_features(spark, odd_dir, tmp_path).toPandas()
    assert list(ranking.feature_rank) == list(range(1, 15))
    assert list(ranking.feature_name[-2:]) == sorted(
        MODEL_FEATURES[-2:]
    ), "the constant ones tie"
    for row in ranking.itertuples():
        col_indices = [
            MODEL_FEATURES.index(name)
            for name in ranking.feature_name[: row.feature_rank]
        ]
        weights = fit_reference_logistic(
            standardize_features(train)[:, col_indices], train.is_fraud
        )[:-1]
        assert row.coefficient == pytest.approx(weights[-1], abs=1e-4)
        assert abs(weights[-1]) <= abs(weights).min() + 1e-4
        auc = pairwise_auc(
            validation.assign(score=margins(train, validation, col_indices))
        )
        assert row.validation_auc == pytest.approx(auc, abs=0.005)
    selected = list(ranking.feature_name[: ranking.validation_auc.argmax() + 1])
    assert list(ranking.feature_name[ranking.is_selected]) == selected
    assert json.loads((tmp_path / "selected_features.json").read_text()) == selected
