import json
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, when

from tests.support import pairwise_auc
from txnrisk.models.classifiers import CLASSIFIERS, Logistic
from txnrisk.models.selection import CrossValidation, sample_trials, summarize_trials
from txnrisk.models.store import load_model
from txnrisk.models.training import Recipe
from txnrisk.plans import training
from txnrisk.sources.formats import create_small_table
from txnrisk.sources.outputs import read_output


def accuracy(fold):
    return (fold.prediction == fold.is_fraud).mean()


def precision(fold):
    return fold.is_fraud[fold.score > 0.5].mean()


def compute_fold_metric(scores, metric):
    return scores.groupby("fold_no").apply(metric, include_groups=False)


def test_cross_validation_scores_each_row_once_and_saves_metrics(
    spark, sample_dir, tmp_path
):
    scores = training.cross_validate(spark, sample_dir, tmp_path).toPandas()
    labelled_df = spark.read.parquet(f"{sample_dir}/model_inputs.parquet").where(
        "is_fraud IN (0, 1)"
    )
    assert scores.row_id.is_unique and len(scores) == labelled_df.count()
    assert set(scores.fold_no) == set(range(10)) and pairwise_auc(scores) > 0.8

    aucs = compute_fold_metric(scores, pairwise_auc)
    saved_metrics = (
        read_output(spark, tmp_path, "fold_metrics").toPandas().sort_values("fold_no")
    )
    summary = (
        read_output(spark, tmp_path, "fold_summary").where("metric = 'auc'").first()
    )
    assert list(saved_metrics.auc) == pytest.approx(list(aucs))
    assert (summary.mean_value, summary.std_value) == pytest.approx(
        (aucs.mean(), aucs.std(ddof=0))
    )
    assert len(load_model(spark, tmp_path / "logistic").features) == 14


def test_validation_fold_does_not_leak_into_training(odd_population):
    def score_first_fold(df):
        scores_df = CrossValidation(df, Recipe("row_id"), folds=2).scores(
            {"model": Logistic()}
        )
        return dict(scores_df.where("fold_no = 0").select("row_id", "score").collect())

    before = score_first_fold(odd_population)
    changed_ids = list(before)[::2]
    unchanged_ids = list(before)[1::2]
    amount = when(col("row_id").isin(changed_ids), 1e6).otherwise(col("amount"))
    after = score_first_fold(odd_population.withColumn("amount", amount))
    assert [after[i] for i in unchanged_ids] == pytest.approx(
        [before[i] for i in unchanged_ids]
    )


def test_leaderboard_metrics_match_saved_scores(spark, sample_dir, tmp_path):
    leaderboard = training.model_leaderboard(
        spark, sample_dir, tmp_path, folds=3, rounds=10
    ).toPandas()
    leaderboard = leaderboard.set_index("model_name")
    scores = read_output(spark, tmp_path, "leaderboard_scores").toPandas()
    assert set(leaderboard.index) == set(CLASSIFIERS) and (leaderboard.auc > 0.78).all()
    assert leaderboard.sort_values("model_rank").accuracy.is_monotonic_decreasing
    assert (scores.groupby("row_id").fold_no.nunique() == 1).all()
    for name, group in scores.groupby("model_name"):
        expected = [
            compute_fold_metric(group, metric).mean()
            for metric in (accuracy, pairwise_auc, precision)
        ]
        actual = leaderboard.loc[name, ["accuracy", "auc", "fraud_precision"]]
        assert list(actual) == pytest.approx(expected)


def test_leaderboard_defaults_to_preset_boosting_rounds(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        training, "CrossValidation", lambda df, recipe, folds: nullcontext(folds)
    )
    monkeypatch.setattr(training, "write_leaderboard", lambda *args: args[:2])
    assert training.model_leaderboard(spark, odd_dir) == (10, CLASSIFIERS)


def test_tuning_selects_highest_precision_of_eleven_distinct_trials(
    spark, odd_dir, tmp_path
):
    trials = training.tune_model(spark, odd_dir, tmp_path, folds=3).toPandas()
    trials = trials.set_index("trial_no").sort_index()
    scores = read_output(spark, tmp_path, "tuning_scores").toPandas()
    precisions = [
        compute_fold_metric(group, precision).mean()
        for _, group in scores.groupby("trial_no")
    ]
    assert list(trials.index) == list(range(11)) and trials.settings.is_unique
    assert json.loads(trials.settings[0]) == {"penalty": 1.0}
    assert list(trials.mean_precision) == pytest.approx(precisions)
    assert list(trials.index[trials.is_chosen]) == [trials.mean_precision.idxmax()]
    assert load_model(spark, tmp_path / "tuned_model").weights


def test_tuning_selects_baseline_when_no_trial_is_better(spark):
    trials = sample_trials(CLASSIFIERS["gbt_fast"], 2, seed=123)
    assert trials == sample_trials(CLASSIFIERS["gbt_fast"], 2, seed=123)
    records = [(trial, 0, label, 0.9) for trial in trials for label in (0, 1)]
    scores_df = create_small_table(
        spark, records, "trial_no int, fold_no int, is_fraud int, score double"
    )
    best_trial_df = summarize_trials(scores_df, trials).where("is_chosen")
    assert [row.trial_no for row in best_trial_df.collect()] == [0]
