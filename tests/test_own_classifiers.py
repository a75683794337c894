"""Custom Spark ML classifiers are tuned, saved and served like the built-in classifiers."""

import json

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from txnrisk.columns import MODEL_FEATURES
from txnrisk.jobs.modelling import tune_and_refit
from txnrisk.models.classifiers import Logistic
from txnrisk.models.selection import sample_trials, summarize_trials
from txnrisk.sources.formats import create_small_table


@pytest.mark.parametrize(
    ("objective", "best"),
    [
        (lambda: "recall", 0),
        (BinaryClassificationEvaluator, 1),
        (lambda: MulticlassClassificationEvaluator(metricName="logLoss"), 2),
    ],
)
def test_selects_best_trial_for_given_objective(spark, objective, best):
    scores = {0: (0.9, 0.8), 1: (0.1, 0.2), 2: (0.1, 0.9)}
    records = [
        (t, fold, y, scores[t][y]) for t in scores for fold in (0, 1) for y in (0, 1)
    ]
    scores_df = create_small_table(
        spark, records, "trial_no int, fold_no int, is_fraud int, score double"
    )
    summary_df = summarize_trials(
        scores_df, sample_trials(Logistic(), 2, 1), objective=objective()
    )
    assert [row.trial_no for row in summary_df.filter("is_chosen").collect()] == [best]
