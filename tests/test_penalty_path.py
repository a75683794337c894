import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from txnrisk.models import penalty_path
from txnrisk.models.classifiers import Logistic, fit_logistics
from txnrisk.models.selection import CrossValidation
from txnrisk.models.training import Recipe, TrainingSet

RECIPE = Recipe("row_id", balancing="none")
VARIANTS = [Logistic(penalty) for penalty in (1.0, 0.1, 1_000.0)]


def test_each_subsequent_penalty_converges_to_its_optimum(odd_population):
    with TrainingSet(odd_population, RECIPE) as train:
        models = fit_logistics(VARIANTS, train)
        examples = train.examples.collect()
    z = np.array([row.features for row in examples])
    labels = [row.label for row in examples]
    for variant, model in zip(VARIANTS[1:], models[1:]):
        weights = np.array(model.weights)
        residuals = 1 / (1 + np.exp(-z @ weights - model.intercept)) - labels
        gradient = [*(residuals @ z + variant.penalty * weights), residuals.sum()]
        assert np.abs(gradient).max() < 1e-6


def test_unconverged_penalty_falls_back_to_separate_fit(odd_population, monkeypatch):
    monkeypatch.setattr(penalty_path, "MAX_SCANS", 1)
    with TrainingSet(odd_population, RECIPE) as train:
        _, model = fit_logistics(VARIANTS[::2], train)
        assert model.weights == pytest.approx(VARIANTS[2].fit(train).weights)


def test_spark_ml_fit_runs_once_per_fold_for_all_penalties(odd_population, monkeypatch):
    original_fit = LogisticRegression.fit
    fit_calls = []

    def spy_fit(estimator, examples_df):
        fit_calls.append(estimator)
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    with CrossValidation(odd_population, RECIPE, folds=2) as cv:
        scores_df = cv.scores(dict(enumerate(VARIANTS)))
        assert (
            scores_df.count() == 3 * odd_population.filter("is_fraud IN (0, 1)").count()
        )
    assert len(fit_calls) == 2
